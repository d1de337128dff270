-- uses: _flagged_orders
SELECT ['city', 'state', NULL, 'all'][grouping(state, city) + 1] AS level, state, city,
       count(*) AS total_orders, count(*) FILTER (orderstatus = 'CANCELLED') AS cancelled_orders,
       count(delay_days) AS dated_orders, count(*) FILTER (delay_days > 3) AS late_orders,
       round(100000 * cancelled_orders // total_orders * 0.001, 2) AS cancel_rate,
       round(100000 * late_orders // nullif(dated_orders, 0) * 0.001, 2) AS late_rate
FROM (
    SELECT *, upper(trim(shippingstate, ' ')) AS state, upper(trim(shippingcity, ' ')) AS city
    FROM _flagged_orders
)
GROUP BY ROLLUP (state, city)
HAVING count(*) > 0
