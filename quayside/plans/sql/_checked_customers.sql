-- uses: parse_direct_customers
SELECT *,
       CASE
           WHEN greatest(len(customerid), len(city), len(customersegment)) > 50 THEN 'too_long'
       END AS fault,
       coalesce(fault, CASE
           WHEN row_number() OVER (PARTITION BY line) > 1 THEN 'repeat'
           WHEN count(DISTINCT line) OVER (PARTITION BY customerid, fault) > 1 THEN 'key_conflict'
       END, 'loaded') AS outcome
FROM parse_direct_customers AS line
