SELECT 'orders' AS table_name, orderid AS row_id, column_name, raw_value
FROM bronze_orders
UNPIVOT (raw_value FOR column_name
         IN (orderdate, shipdate, actualdeliverydate, expecteddeliverydate))
WHERE regexp_replace(raw_value, '\d', '0', 'g')
      <> if(column_name = 'expecteddeliverydate', '0000-00-00', '0000-00-00 00:00:00')
UNION ALL
SELECT 'products', productid, 'launchdate', launchdate
FROM bronze_products
WHERE regexp_replace(launchdate, '\d', '0', 'g') LIKE '00/00/0000%'
