-- The cohort report for the market and for all cities.
-- uses: _delivery_statuses, order_delivery_status
WITH buyers AS (
    SELECT scope, cohort, customerid, count(*) AS n, count(*) FILTER (is_cancelled = 1) AS lost,
           count(*) FILTER (delivery_status = 'Late delivery') AS late
    FROM (
        SELECT 'market' AS scope, * FROM order_delivery_status
        UNION ALL BY NAME SELECT 'all' AS scope, * FROM _delivery_statuses
    )
    GROUP BY ALL
)
SELECT scope, cohort, count(*) AS total_customers, count(*) FILTER (n > 1) AS repeated_customers,
       round(100000 * repeated_customers // total_customers * 0.001, 2)
           AS repeated_customers_percent,
       sum(n)::BIGINT AS total_orders, sum(lost)::BIGINT AS cancelled_orders,
       round(100000 * cancelled_orders // total_orders * 0.001, 2) AS cancel_rate,
       round(100000 * nullif(sum(late), 0)::BIGINT // total_orders * 0.001, 2) AS late_delivery_rate
FROM buyers
GROUP BY scope, cohort
