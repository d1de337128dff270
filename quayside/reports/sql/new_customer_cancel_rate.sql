-- uses: _shop_orders
SELECT round(100000 * count(*) FILTER (cancelled) // nullif(count(*), 0) * 0.001, 2)
           AS cancellation_rate
FROM _shop_orders
WHERE in_market AND is_new
