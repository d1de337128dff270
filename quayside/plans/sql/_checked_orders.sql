-- uses: parse_direct_orders, _checked_customers
SELECT *,
       CASE
           WHEN totalamount_ngn IS NULL THEN 'null_required'
           WHEN greatest(len(orderid), len(customerid)) > 20
                OR greatest(len(orderstatus), len(shippingmethod), len(shippingcity),
                            len(paymentstatus), len(shippingtype)) > 50 THEN 'too_long'
       END AS fault,
       coalesce(fault, CASE
           WHEN row_number() OVER (PARTITION BY line) > 1 THEN 'repeat'
           WHEN count(DISTINCT line) OVER (PARTITION BY orderid, fault) > 1 THEN 'key_conflict'
           WHEN customerid NOT IN (SELECT customerid FROM _checked_customers AS c
                                   WHERE c.outcome = 'loaded') THEN 'orphan'
       END, 'loaded') AS outcome
FROM parse_direct_orders AS line
