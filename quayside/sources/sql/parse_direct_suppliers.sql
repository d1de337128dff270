-- uses: _direct_lines
SELECT t[1] AS supplierid, t[2] AS suppliername,
       try_cast(regexp_extract(t[3], '^ *(\d+) *$', 1) AS INTEGER) AS supplierrating
FROM _direct_lines
WHERE feed = 'suppliers_slim' AND len(t) = 3
