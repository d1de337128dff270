-- uses: _warehouse_lines
SELECT f[1] AS customerid, f[2] AS firstname, f[3] AS lastname, f[4] AS email, f[5] AS address,
       f[6] AS city, f[7] AS postalcode, f[8] AS registrationdate, f[9] AS lastlogindate,
       f[10] AS customersegment, f[11] AS dateofbirth, f[12] AS phone
FROM _warehouse_lines
WHERE feed = 'customers' AND reason IS NULL
