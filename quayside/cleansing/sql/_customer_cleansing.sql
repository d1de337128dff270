-- Each kept customer, cleaned, beside the `raw` row it came from.
WITH prepared AS (
    SELECT *, raw, regexp_replace(phone, '\D', '', 'g') AS digits,
           upper(trim(customersegment, ' ')) AS tier
    FROM bronze_customers AS raw
    WHERE NOT contains(customerid, 'D')
)
SELECT * EXCLUDE (digits, tier) REPLACE (
           trim(address, ' ') AS address,
           ifnull(postalcode, 'NA') AS postalcode,
           try_strptime(regexp_extract(registrationdate, '^ *(\d\d?/\d\d?/\d{4})( |$)', 1),
                        '%m/%d/%Y')::DATE AS registrationdate,
           try_strptime(regexp_extract(lastlogindate, '^ *(\d\d?/\d\d?/\d{4} \d\d?:\d\d) *$', 1),
                        '%m/%d/%Y %H:%M') AS lastlogindate,
           coalesce(
               nullif(regexp_extract(tier, '^(VIP|PLATINUM|GOLD|NEW|STANDARD|SILVER|BRONZE)'), ''),
               if(tier = 'STD.', 'STANDARD', tier),
               'UNCLASSIFIED'
           ) AS customersegment,
           try_strptime(regexp_extract(dateofbirth, '^ *(\d\d?/\d\d?/\d{4})( |$)', 1),
                        '%m/%d/%Y')::DATE AS dateofbirth,
           if(len(digits) >= 10,
              if(digits[:3] = '001', '+1' || digits[4:13],
                 if(digits[1] = '1', '+1', '') || digits[:10]),
              NULL) AS phone
       ),
       if(len(digits) > 10, digits[if(digits[:3] = '001', 14, 11):], ' ') AS phone_extension
FROM prepared
