-- uses: _shop_orders
WITH months AS (
    SELECT city, order_month, count(*) AS total_orders, count(DISTINCT customerid) AS buyers,
           sum(if(cancelled, 0, totalamount_ngn))::DECIMAL(25, 4) AS revenue_ngn,
           round(100000 * count(*) FILTER (cancelled) // count(*) * 0.001, 2) AS cancel_rate
    FROM _shop_orders
    WHERE orderdate IS NOT NULL
    GROUP BY city, order_month
)
SELECT m.*, round(100000 * (m.total_orders - p.total_orders) // p.total_orders * 0.001, 2)
           AS growth_percent
FROM months AS m
LEFT JOIN months AS p ON p.city = m.city AND p.order_month + INTERVAL 1 MONTH = m.order_month
