-- uses: _shop_orders
SELECT method AS shippingmethod,
       round(1000 * sum(delay)::BIGINT // count(*) * 0.001, 2) AS avg_delivery_delay,
       round(stddev_pop(delay)::DECIMAL(24, 10), 2) AS stddev_delivery_delay
FROM _shop_orders
WHERE delay IS NOT NULL
GROUP BY method
