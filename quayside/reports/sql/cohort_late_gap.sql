-- uses: _shop_orders
SELECT city, count(*) FILTER (is_new) AS new_orders,
       count(*) FILTER (is_new AND delay > 3) AS new_late,
       count(*) FILTER (NOT is_new) AS existing_orders,
       count(*) FILTER (NOT is_new AND delay > 3) AS existing_late,
       CASE WHEN count(DISTINCT is_new) = 2 AND count(DISTINCT delay > 3) = 2 THEN
           (new_late / new_orders - existing_late / existing_orders)
           / sqrt(var_pop((delay > 3)::INTEGER) * (1 / new_orders + 1 / existing_orders))
       END AS z_score
FROM _shop_orders
WHERE known_customer AND delay IS NOT NULL
GROUP BY city
