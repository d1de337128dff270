-- uses: _clean_updates
SELECT changedat::DATE AS change_date, shippingcity, count(*) AS update_count,
       count(DISTINCT orderid) FILTER (orderstatus = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (exportedat > changedat + INTERVAL 24 HOUR) AS late_updates
FROM _clean_updates
GROUP BY ALL
