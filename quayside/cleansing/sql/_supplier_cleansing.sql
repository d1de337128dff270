-- Each supplier, cleaned, beside the `raw` row it came from.
SELECT * EXCLUDE (digits) REPLACE (
           ifnull(region, 'Unknown') AS region,
           if(len(digits) > 10 AND digits[1] IN ('0', '1'),
              if(digits[1] = '1', '+1 ', '') || digits[2:11], digits[:10]) AS phone,
           ifnull(try_cast(try_cast(
               regexp_extract(yearsinbusiness, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 0)
           ) AS INTEGER), 0) AS yearsinbusiness,
           ifnull(
               try_cast(regexp_extract(supplierrating, '\d(\.\d)?') AS DECIMAL(2, 1)), 0.0
           ) AS supplierrating
       )
FROM (SELECT *, raw, regexp_replace(phone, '\D', '', 'g') AS digits FROM bronze_suppliers AS raw)
