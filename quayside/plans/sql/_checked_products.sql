-- uses: parse_direct_products, _checked_suppliers
SELECT *,
       CASE
           WHEN unitprice_ngn IS NULL OR launchdate IS NULL THEN 'null_required'
           WHEN greatest(len(productid), len(supplierid)) > 20 OR len(productname) > 255
                OR len(category) > 100 OR len(productstatus) > 50 THEN 'too_long'
       END AS fault,
       coalesce(fault, CASE
           WHEN row_number() OVER (PARTITION BY line) > 1 THEN 'repeat'
           WHEN count(DISTINCT line) OVER (PARTITION BY productid, fault) > 1 THEN 'key_conflict'
           WHEN supplierid NOT IN (SELECT supplierid FROM _checked_suppliers AS s
                                   WHERE s.outcome = 'loaded') THEN 'orphan'
       END, 'loaded') AS outcome
FROM parse_direct_products AS line
