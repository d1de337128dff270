-- uses: clean_customers
SELECT 'orders' AS table_name, orderid AS row_id, customerid AS missing_key
FROM bronze_orders
WHERE customerid <> ALL (SELECT customerid FROM clean_customers)
UNION ALL
SELECT 'products', productid, supplierid
FROM bronze_products
WHERE supplierid <> ALL (SELECT supplierid FROM bronze_suppliers)
