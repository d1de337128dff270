-- uses: _shop_orders
WITH members AS (
    SELECT customerid, date_trunc('month', registrationdate)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM direct_customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customerid) AS active_customers,
       round(100000 * active_customers // cohort_size * 0.001, 2) AS retention_percent
FROM members JOIN _shop_orders USING (customerid)
WHERE months_since >= 0
GROUP BY 1, 2, 3
