-- None of the three fixes touches a column that the scorecard reads.
-- uses: _checked_suppliers, _checked_products, _checked_customers, _checked_orders
-- uses: _checked_order_items
WITH direct_suppliers AS (FROM _checked_suppliers WHERE outcome = 'loaded'),
     direct_products AS (FROM _checked_products WHERE outcome = 'loaded'),
     direct_customers AS (FROM _checked_customers WHERE outcome = 'loaded'),
     direct_orders AS (FROM _checked_orders WHERE outcome = 'loaded'),
     direct_order_items AS (FROM _checked_order_items WHERE outcome = 'loaded')
SELECT * FROM ({{supplier_scorecard}})
