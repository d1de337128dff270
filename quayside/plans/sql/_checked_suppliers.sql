-- uses: parse_direct_suppliers
SELECT *,
       CASE
           WHEN len(supplierid) > 20 OR len(suppliername) > 100 THEN 'too_long'
       END AS fault,
       coalesce(fault, CASE
           WHEN row_number() OVER (PARTITION BY line) > 1 THEN 'repeat'
           WHEN count(DISTINCT line) OVER (PARTITION BY supplierid, fault) > 1 THEN 'key_conflict'
       END, 'loaded') AS outcome
FROM parse_direct_suppliers AS line
