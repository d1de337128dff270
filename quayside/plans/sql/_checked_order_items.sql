-- uses: parse_direct_order_items, _checked_orders, _checked_products
SELECT *,
       CASE
           WHEN quantity IS NULL OR unitpriceatpurchase_ngn IS NULL THEN 'null_required'
           WHEN greatest(len(orderitemid), len(orderid), len(productid)) > 20
                OR len(returnstatus) > 50 THEN 'too_long'
       END AS fault,
       coalesce(fault, CASE
           WHEN row_number() OVER (PARTITION BY line) > 1 THEN 'repeat'
           WHEN count(DISTINCT line) OVER (PARTITION BY orderitemid, fault) > 1 THEN 'key_conflict'
           WHEN orderid NOT IN (SELECT orderid FROM _checked_orders AS o WHERE o.outcome = 'loaded')
                OR productid NOT IN (SELECT productid FROM _checked_products AS p
                                     WHERE p.outcome = 'loaded') THEN 'orphan'
       END, 'loaded') AS outcome
FROM parse_direct_order_items AS line
