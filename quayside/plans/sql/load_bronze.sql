-- uses: _raw_suppliers, _raw_products, _raw_customers, read_orders_csv, _raw_order_items
WITH bronze_suppliers AS (FROM _raw_suppliers),
     bronze_products AS (FROM _raw_products),
     bronze_customers AS (FROM _raw_customers),
     bronze_orders AS (FROM read_orders_csv),
     bronze_order_items AS (FROM _raw_order_items)
SELECT * FROM ({{_content_profile}})
