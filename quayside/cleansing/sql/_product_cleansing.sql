-- Each product, cleaned, beside the `raw` row it came from.
SELECT productid, productname, trim(category, ' ') AS category, supplierid,
       round(abs(unitprice), 2)::DECIMAL(18, 2) AS unitprice,
       try_cast(
           if(stock > 0, if(stock % 2 = 0.5, floor(stock), round(stock)), 0) AS INTEGER
       ) AS stockquantity,
       if(stock <= 0, 'OUTOFSTOCK', if(stock > 0 AND status = 'OUTOFSTOCK', 'ACTIVE', status))
           AS productstatus,
       ifnull(['Negative Stock', 'Zero Stock', 'Healthy Stock'][sign(stock) + 2], 'Null Stock')
           AS stockhealth,
       CASE stockhealth
           WHEN 'Null Stock' THEN 'Missing'
           WHEN 'Negative Stock' THEN if(
               list_contains(['S002', 'S004', 'S005', 'S006', 'S007'], supplierid),
               'Supplier-specific Negative Stock', 'Unexpected Negative stock')
           ELSE 'Valid'
       END AS stockanomalyflag,
       coalesce(
           try_strptime(regexp_extract(launchdate, '^\d\d/\d\d/\d{4}'), '%d/%m/%Y'),
           try_strptime(regexp_extract(launchdate, '^ *(\d{4}[/-]\d\d?[/-]\d\d?) *$', 1),
                        ['%Y/%m/%d', '%Y-%m-%d'])
       )::DATE AS launchdate,
       weight_kg, raw
FROM (
    SELECT *, raw, stockquantity AS stock, upper(productstatus) AS status
    FROM bronze_products AS raw
)
