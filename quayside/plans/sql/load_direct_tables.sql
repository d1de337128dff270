-- uses: _checked_suppliers, _checked_products, _checked_customers, _checked_orders
-- uses: _checked_order_items, _direct_lines
SELECT *, count(*) AS line_count
FROM (
    SELECT 'suppliers' AS table_name, outcome FROM _checked_suppliers
    UNION ALL SELECT 'products', outcome FROM _checked_products
    UNION ALL SELECT 'customers', outcome FROM _checked_customers
    UNION ALL SELECT 'orders', outcome FROM _checked_orders
    UNION ALL SELECT 'order_items', outcome FROM _checked_order_items
    UNION ALL
    SELECT replace(feed, '_slim', ''), 'malformed'
    FROM _direct_lines
    WHERE len(t) IS DISTINCT FROM MAP {
        'suppliers_slim': 3, 'products': 9, 'customers_slim': 5, 'orders_slim': 13, 'order_items': 7
    }[feed]
)
GROUP BY ALL
