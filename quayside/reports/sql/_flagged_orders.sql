-- Cleaned orders with their delay and whether that is above the usual one.
-- uses: clean_orders
WITH delays AS (
    SELECT *, (actualdeliverydate::DATE - expecteddeliverydate)::INTEGER AS delay_days
    FROM clean_orders
)
SELECT *, ifnull(delay_days > (
           SELECT round(100 * sum(delay_days)::BIGINT // count(*) * 0.01, 1)
           FROM delays WHERE delay_days >= 0
       ), false) AS is_late
FROM delays
