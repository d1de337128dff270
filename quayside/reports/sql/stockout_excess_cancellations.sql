-- uses: _shop_lines
WITH baskets AS (
    SELECT cancelled, bool_or(stockout) AS stockout,
           (2 ** floor(log2(count(*))))::BIGINT AS min_lines
    FROM _shop_lines
    WHERE in_market
    GROUP BY orderid, cancelled
),
classes AS (
    SELECT min_lines, count(*) FILTER (stockout) AS stockout_orders,
           count(*) FILTER (stockout AND cancelled) AS stockout_cancelled,
           count(*) FILTER (NOT stockout) AS other_orders,
           count(*) FILTER (NOT stockout AND cancelled) AS other_cancelled
    FROM baskets
    GROUP BY min_lines
),
pooled AS (
    SELECT *, (sum(other_cancelled) OVER () + 0.5) / (sum(other_orders) OVER () + 1) AS overall
    FROM classes
),
estimates AS (
    SELECT *, (other_cancelled + 20 * overall) / (other_orders + 20) AS usual,
           1.959964 * sqrt(stockout_orders * usual * (1 - usual)
                           * (other_orders + 20 + stockout_orders) / (other_orders + 21)) AS margin
    FROM pooled
)
SELECT * EXCLUDE (overall, usual, margin),
       round(100000 * stockout_cancelled // nullif(stockout_orders, 0) * 0.001, 2)
           AS stockout_cancel_rate,
       round(100000 * other_cancelled // nullif(other_orders, 0) * 0.001, 2) AS other_cancel_rate,
       stockout_cancelled - stockout_orders * usual AS excess_cancellations,
       excess_cancellations - margin AS excess_low, excess_cancellations + margin AS excess_high
FROM estimates
