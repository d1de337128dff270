WITH stocked AS (
    SELECT supplierid, (stockquantity < 0)::INTEGER AS negative
    FROM bronze_products
    WHERE supplierid IS NOT NULL AND stockquantity IS NOT NULL
),
own AS (
    SELECT supplierid, count(*) AS stock_rows, sum(negative)::BIGINT AS negative_rows
    FROM stocked
    GROUP BY supplierid
),
compared AS (
    SELECT *,
           (SELECT avg(negative) FROM stocked WHERE supplierid <> own.supplierid) AS other_share,
           (SELECT count(*) FROM stocked WHERE supplierid <> own.supplierid) AS other_rows,
           (SELECT var_pop(negative) FROM stocked) AS variance
    FROM own
)
SELECT supplierid, stock_rows, negative_rows,
       round(100000 * negative_rows // stock_rows * 0.001, 2) AS negative_percent,
       CASE WHEN variance > 0 AND other_rows > 0 THEN
           (negative_rows / stock_rows - other_share)
           / sqrt(variance * (1 / stock_rows + 1 / other_rows))
       END AS z_score,
       supplierid IN ('S002', 'S004', 'S005', 'S006', 'S007') AS on_watchlist,
       if(z_score > 3, if(on_watchlist, 'keep', 'add'), if(on_watchlist, 'drop', NULL)) AS advice
FROM compared
