-- The raw orders, each replaced by its newest raw update if it has one.
SELECT * FROM bronze_orders ANTI JOIN order_updates USING (orderid)
UNION ALL
SELECT * EXCLUDE (updateid, changedat, exportedat)
FROM order_updates
WHERE orderid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY changedat DESC, updateid DESC) = 1
