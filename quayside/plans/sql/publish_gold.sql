-- uses: top_demand_cancelled_products, cohort_behavior, supplier_fulfillment
SELECT view_name, measure, figures[1]::BIGINT AS row_count, figures[2] AS total
FROM (
    SELECT 'top_demand_cancelled_products' AS view_name,
           [count(*), sum(COLUMNS(* EXCLUDE (productid, productname)))::DECIMAL(30, 2)]
    FROM top_demand_cancelled_products
    UNION ALL BY NAME
    SELECT 'customer_behavior_metrics_cohort_view' AS view_name,
           [count(*), sum(COLUMNS(* EXCLUDE (cohort)))::DECIMAL(30, 2)]
    FROM cohort_behavior
    UNION ALL BY NAME
    SELECT 'supplier_fulfillment_metrics_portharcourt_view' AS view_name,
           [count(*), sum(COLUMNS(* EXCLUDE (supplierid)))::DECIMAL(30, 2)]
    FROM supplier_fulfillment
)
UNPIVOT (figures FOR measure IN (COLUMNS(* EXCLUDE (view_name))))
