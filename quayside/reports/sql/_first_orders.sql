-- Each known customer's first order, with the days to their second and to the end of the table.
-- uses: _shop_orders
SELECT if(is_new, 'New', 'Existing') AS cohort,
       CASE
           WHEN cancelled THEN 'cancelled'
           WHEN delay IS NULL THEN 'unknown'
           WHEN delay > 3 THEN 'late'
           ELSE 'on_time'
       END AS first_outcome,
       lead(orderdate::DATE) OVER history - orderdate::DATE AS gap,
       last_day - orderdate::DATE AS watched
FROM _shop_orders
WHERE orderdate IS NOT NULL AND known_customer
WINDOW history AS (PARTITION BY customerid ORDER BY orderdate, orderid)
QUALIFY row_number() OVER history = 1
