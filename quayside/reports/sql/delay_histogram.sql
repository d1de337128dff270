-- uses: _shop_orders
SELECT delay AS delivery_delay, count(*) AS frequency
FROM _shop_orders
WHERE delay IS NOT NULL
GROUP BY delay
ORDER BY 2 DESC
