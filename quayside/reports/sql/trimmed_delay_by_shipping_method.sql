-- uses: _shop_orders
SELECT method AS shippingmethod,
       round(1000 * sum(kept)::BIGINT // count(kept) * 0.001, 2) AS avg_delay_capped,
       round(stddev_pop(kept)::DECIMAL(24, 10), 2) AS stddev_delay_capped
FROM (SELECT *, if(delay BETWEEN -30 AND 30, delay, NULL) AS kept FROM _shop_orders)
WHERE delay IS NOT NULL
GROUP BY method
