-- uses: _shop_orders
WITH dated AS (
    SELECT * FROM _shop_orders WHERE orderdate IS NOT NULL
),
firsts AS (
    SELECT customerid, if(is_new, 'New', 'Existing') AS own_cohort, last_day, ever_late,
           delay > 3 AS first_late, expecteddeliverydate::DATE + 3 AS deadline,
           [in_market::TEXT, upper(trim(shippingmethod, ' ')),
            date_trunc('quarter', orderdate)::TEXT] AS setting
    FROM (
        SELECT *, bool_or(delay > 3) OVER (PARTITION BY customerid) AS ever_late
        FROM dated
        WHERE NOT cancelled AND delay IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY orderdate, orderid) = 1
    )
),
buyers AS (
    SELECT firsts.*, count(*) > 1 AS ever_repeats,
           bool_or(orderdate::DATE - deadline BETWEEN 1 AND 90) AS comes_back,
           floor(log2(nullif(count(*) FILTER (orderdate::DATE <= deadline), 0))) AS activity
    FROM firsts JOIN dated USING (customerid)
    GROUP BY ALL
),
cases AS (
    SELECT 'any_delivery' AS comparison, own_cohort, ever_late AS late,
           ever_repeats::INTEGER AS repeats, NULL AS setting, NULL AS activity
    FROM buyers
    UNION ALL
    SELECT 'first_delivery', own_cohort, first_late, comes_back::INTEGER, setting, activity
    FROM buyers
    WHERE deadline + 90 <= last_day
),
strata AS (
    SELECT comparison, unnest([own_cohort, 'All']) AS cohort,
           count(*) FILTER (late) AS n1, count(*) FILTER (NOT late) AS n0,
           avg(repeats) FILTER (late) AS p1, avg(repeats) FILTER (NOT late) AS p0,
           nullif(n1 * n0, 0) / count(*) AS weight
    FROM cases
    GROUP BY comparison, own_cohort, setting, activity
),
pooled AS (
    SELECT comparison, cohort, sum(n1)::BIGINT AS late_customers,
           sum(n0)::BIGINT AS on_time_customers,
           sum(weight * p1) / sum(weight) AS late_repeat_rate,
           sum(weight * p0) / sum(weight) AS on_time_repeat_rate,
           late_repeat_rate - on_time_repeat_rate AS effect,
           sqrt(sum(weight ** 2 * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) / sum(weight) AS error
    FROM strata
    GROUP BY comparison, cohort
)
SELECT * EXCLUDE (error),
       effect - 1.959964 * error AS effect_low, effect + 1.959964 * error AS effect_high
FROM pooled
