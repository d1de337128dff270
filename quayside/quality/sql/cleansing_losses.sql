-- uses: _supplier_cleansing, _product_cleansing, _customer_cleansing, _order_cleansing
-- uses: _order_item_cleansing, _bronze_columns
WITH kept AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *
    FROM (
        SELECT 'suppliers' AS table_name, * FROM _supplier_cleansing
        UNION ALL BY NAME SELECT 'products' AS table_name, * FROM _product_cleansing
        UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM _customer_cleansing
        UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM _order_cleansing
        UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM _order_item_cleansing
    )
),
before AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM (SELECT row_id, table_name, raw.* FROM kept))
    UNPIVOT (old FOR column_name IN (COLUMNS(* EXCLUDE (row_id, table_name))))
),
after AS (
    FROM (SELECT COLUMNS(* EXCLUDE (raw))::TEXT FROM kept)
    UNPIVOT (new FOR column_name IN (COLUMNS(* EXCLUDE (row_id, table_name))))
),
cells AS (FROM before FULL JOIN after USING (row_id, table_name, column_name)),
sizes AS (SELECT table_name, count(*) AS size FROM kept GROUP BY table_name)
SELECT table_name, column_name, ifnull(size, 0) AS kept_rows, row_count - kept_rows AS dropped_rows,
       kept_rows - count(old) AS raw_nulls,
       count(new) FILTER (old IS NULL) AS filled_values,
       count(old) FILTER (new IS NULL) AS lost_values,
       kept_rows - count(new) AS clean_nulls
FROM _bronze_columns
LEFT JOIN sizes USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, size, row_count
