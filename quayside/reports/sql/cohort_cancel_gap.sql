-- uses: _shop_orders
SELECT city, count(*) FILTER (is_new) AS new_orders,
       count(*) FILTER (is_new AND cancelled) AS new_cancelled,
       count(*) FILTER (NOT is_new) AS existing_orders,
       count(*) FILTER (NOT is_new AND cancelled) AS existing_cancelled,
       CASE WHEN count(DISTINCT is_new) = 2 AND count(DISTINCT cancelled) = 2 THEN
           (new_cancelled / new_orders - existing_cancelled / existing_orders)
           / sqrt(var_pop(cancelled::INTEGER) * (1 / new_orders + 1 / existing_orders))
       END AS z_score
FROM _shop_orders
WHERE known_customer
GROUP BY city
