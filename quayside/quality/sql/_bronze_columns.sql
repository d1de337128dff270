-- Every column of the raw tables, with its table's number of rows.
SELECT table_name, column_name, row_count
FROM (
    SELECT 'suppliers' AS table_name, count(COLUMNS(*) IS NULL) FROM bronze_suppliers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(COLUMNS(*) IS NULL) FROM bronze_products
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(COLUMNS(*) IS NULL) FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, count(COLUMNS(*) IS NULL) FROM bronze_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(COLUMNS(*) IS NULL) FROM bronze_order_items
)
UNPIVOT (row_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
