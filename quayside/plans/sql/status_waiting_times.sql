-- uses: order_status_history
WITH waits AS (
    SELECT orderstatus,
           lead(orderstatus) OVER (PARTITION BY orderid ORDER BY version) AS next_status,
           valid_to IS NULL AS is_open,
           date_sub('minute', valid_from,
                    coalesce(valid_to, (SELECT max(changedat) FROM order_updates))) AS waited
    FROM order_status_history
)
SELECT orderstatus, next_status, is_open, count(*) AS periods,
       round((1000 * sum(waited) // (60 * periods))::BIGINT * 0.001, 2) AS mean_hours,
       round(1000 * max(waited) // 60 * 0.001, 2) AS max_hours
FROM waits
GROUP BY orderstatus, next_status, is_open
