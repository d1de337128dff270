-- uses: _warehouse_lines
SELECT f[1] AS supplierid, f[2] AS suppliername, f[3] AS country, f[4] AS region,
       f[5] AS contactemail, f[6] AS phone, f[7] AS yearsinbusiness, f[8] AS supplierrating
FROM _warehouse_lines
WHERE feed = 'suppliers' AND reason IS NULL
