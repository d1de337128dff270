SELECT *, count(*) AS row_count
FROM (
    SELECT 'customers', 'address', address FROM bronze_customers
    UNION ALL SELECT 'orders', 'shippingmethod', shippingmethod FROM bronze_orders
    UNION ALL SELECT 'orders', 'paymentmethod', paymentmethod FROM bronze_orders
    UNION ALL SELECT 'orders', 'shippingstate', shippingstate FROM bronze_orders
    UNION ALL SELECT 'orders', 'paymentstatus', paymentstatus FROM bronze_orders
    UNION ALL SELECT 'suppliers', 'region', region FROM bronze_suppliers
    UNION ALL SELECT 'products', 'category', category FROM bronze_products
) AS cells(table_name, column_name, raw_value)
WHERE regexp_matches(raw_value, '^ | $')
GROUP BY ALL
