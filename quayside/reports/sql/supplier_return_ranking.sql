-- uses: _shop_lines
WITH rates AS (
    SELECT lower(category) AS category, supplierid, count(*) AS delivered_lines,
           count(*) FILTER (return_label IN ('approved', 'completed')) AS returned_lines,
           round(100000 * returned_lines // delivered_lines * 0.001, 2) AS return_rate
    FROM _shop_lines
    WHERE status IN ('delivered', 'returned')
    GROUP BY 1, 2
)
SELECT *,
       round((100000 * sum(returned_lines) OVER peers // sum(delivered_lines) OVER peers)::BIGINT
             * 0.001, 2) AS category_return_rate,
       rank() OVER (PARTITION BY category ORDER BY return_rate DESC) AS return_rank
FROM rates
WINDOW peers AS (PARTITION BY category)
