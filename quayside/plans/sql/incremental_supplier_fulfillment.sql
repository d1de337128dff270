-- uses: _updated_raw_orders
WITH bronze_orders AS (FROM _updated_raw_orders)
SELECT * FROM ({{supplier_fulfillment}})
