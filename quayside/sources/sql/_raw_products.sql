-- uses: _warehouse_lines
SELECT f[1] AS productid, f[2] AS productname, f[3] AS category, f[4] AS supplierid,
       try_cast(num[5] AS DECIMAL(18, 4)) AS unitprice,
       try_cast(num[6] AS DECIMAL(18, 4)) AS stockquantity,
       f[7] AS productstatus, f[8] AS launchdate, try_cast(num[9] AS DECIMAL(18, 4)) AS weight_kg
FROM _warehouse_lines
WHERE feed = 'products' AND reason IS NULL
