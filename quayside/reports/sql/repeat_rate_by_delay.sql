-- uses: _shop_orders
WITH buyers AS (
    SELECT count(*) FILTER (in_market) AS market_orders,
           (bool_or(delay > 3) FILTER (status IN ('delivered', 'shipped')))::INTEGER AS had_delay
    FROM _shop_orders
    WHERE is_new
    GROUP BY customerid
)
SELECT had_delay, count(*) AS total_customers,
       count(*) FILTER (market_orders > 1) AS repeat_customers,
       round(100000 * repeat_customers // total_customers * 0.001, 2) AS repeat_purchase_rate
FROM buyers
WHERE market_orders > 0 AND had_delay IS NOT NULL
GROUP BY had_delay
