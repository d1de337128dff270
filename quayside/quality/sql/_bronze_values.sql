-- Every non-null value of the raw tables, as text.
SELECT table_name, column_name, value
FROM (
    SELECT 'suppliers' AS table_name, COLUMNS(*)::TEXT FROM bronze_suppliers
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::TEXT FROM bronze_products
    UNION ALL BY NAME SELECT 'customers' AS table_name, COLUMNS(*)::TEXT FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, COLUMNS(*)::TEXT FROM bronze_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS(*)::TEXT FROM bronze_order_items
)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
