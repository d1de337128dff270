-- uses: _direct_lines
SELECT t[1] AS productid, t[2] AS productname, t[3] AS category, t[4] AS supplierid,
       try_cast(num[5] AS DECIMAL(15, 4)) AS unitprice_ngn,
       try_cast(try_cast(num[6] AS DECIMAL(18, 0)) AS INTEGER) AS stockquantity,
       nullif(trim(t[7], ' '), '') AS productstatus, year_first[8] AS launchdate,
       try_cast(num[9] AS DECIMAL(10, 2)) AS weight_kg
FROM _direct_lines
WHERE feed = 'products' AND len(t) = 9
