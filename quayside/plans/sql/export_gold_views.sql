-- uses: top_demand_cancelled_products, cohort_behavior, supplier_fulfillment
SELECT 'top_demand_cancelled_products' AS view_name, productid AS row_id, productname AS row_name,
       measure, figure::DECIMAL(20, 2) AS measure_value
FROM top_demand_cancelled_products
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (productid, productname))))
UNION ALL
SELECT 'customer_behavior_metrics_cohort_view', cohort, NULL, measure, figure::DECIMAL(20, 2)
FROM cohort_behavior
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (cohort))))
UNION ALL
SELECT 'supplier_fulfillment_metrics_portharcourt_view', supplierid, NULL, measure,
       figure::DECIMAL(20, 2)
FROM supplier_fulfillment
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (supplierid))))
