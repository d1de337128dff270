-- uses: _shop_orders
SELECT count(*) AS totalorders, count(*) FILTER (cancelled) AS cancelledorders
FROM _shop_orders
WHERE in_market
