-- uses: _direct_lines
SELECT t[1] AS customerid, t[2] AS city, moment[3] AS registrationdate, moment[4] AS lastlogindate,
       t[5] AS customersegment
FROM _direct_lines
WHERE feed = 'customers_slim' AND len(t) = 5
