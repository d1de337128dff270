-- uses: clean_suppliers, clean_products, clean_customers, clean_orders, clean_order_items
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count
FROM (
    SELECT 'suppliers' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT *, 1 AS ingestion_time FROM clean_suppliers)
    UNION ALL BY NAME
    SELECT 'products' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT *, 1 AS ingestion_time FROM clean_products)
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT *, 1 AS ingestion_time FROM clean_customers)
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT *, 1 AS ingestion_time FROM clean_orders)
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT *, 1 AS ingestion_time FROM clean_order_items)
)
UNPIVOT (counts FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
