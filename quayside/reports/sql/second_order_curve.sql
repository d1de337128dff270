-- uses: _first_orders
WITH return_days AS (
    SELECT DISTINCT cohort, first_outcome, gap::INTEGER AS days_after_first
    FROM _first_orders
    WHERE gap IS NOT NULL
),
steps AS (
    SELECT cohort, first_outcome, days_after_first, count(*) AS waiting_customers,
           count(*) FILTER (gap = days_after_first) AS repeat_customers
    FROM return_days JOIN _first_orders USING (cohort, first_outcome)
    WHERE coalesce(gap, watched) >= days_after_first
    GROUP BY cohort, first_outcome, days_after_first
)
SELECT *, 1 - product(1 - repeat_customers / waiting_customers)
              OVER (PARTITION BY cohort, first_outcome ORDER BY days_after_first) AS repeat_share
FROM steps
