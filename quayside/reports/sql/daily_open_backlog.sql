-- uses: _shop_orders
WITH open_days AS (
    SELECT city, expecteddeliverydate::DATE AS promised,
           unnest(range(
               orderdate::DATE, least(actualdeliverydate::DATE, last_day + 1), INTERVAL 1 DAY
           ))::DATE AS backlog_date
    FROM _shop_orders
    WHERE NOT cancelled
)
SELECT city, backlog_date, count(*) AS open_orders,
       count(*) FILTER (backlog_date > promised) AS overdue_orders
FROM open_days
GROUP BY ALL
