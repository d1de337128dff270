SELECT *, count(*) AS row_count
FROM (
    SELECT 'customers', 'customerid', customerid FROM bronze_customers
    UNION ALL SELECT 'orders', 'orderid', orderid FROM bronze_orders
    UNION ALL SELECT 'products', 'productid', productid FROM bronze_products
    UNION ALL SELECT 'suppliers', 'contactemail', contactemail FROM bronze_suppliers
) AS keys(table_name, column_name, key_value)
GROUP BY ALL
HAVING row_count > 1
