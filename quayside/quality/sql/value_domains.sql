SELECT *, count(*) AS row_count
FROM (
    SELECT 'customers', 'customersegment', upper(trim(customersegment, ' ')) FROM bronze_customers
    UNION ALL SELECT 'orders', 'orderstatus', upper(trim(orderstatus, ' ')) FROM bronze_orders
    UNION ALL SELECT 'products', 'productstatus', productstatus FROM bronze_products
    UNION ALL SELECT 'order_items', 'returnstatus', returnstatus FROM bronze_order_items
) AS cells(table_name, column_name, domain_value)
GROUP BY ALL
