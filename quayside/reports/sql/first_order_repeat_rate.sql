-- uses: _first_orders
SELECT cohort, first_outcome,
       count(*) AS total_customers, count(*) FILTER (gap <= 90) AS repeat_customers,
       round(100000 * repeat_customers // total_customers * 0.001, 2) AS repeat_rate
FROM _first_orders
WHERE watched >= 90
GROUP BY cohort, first_outcome
