-- uses: read_orders_csv
WITH bronze_orders AS (FROM read_orders_csv)
SELECT * FROM ({{clean_orders}})
