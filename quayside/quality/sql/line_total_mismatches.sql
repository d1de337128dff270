SELECT * FROM bronze_order_items
WHERE totalitemprice_ngn - quantity * unitpriceatpurchase_ngn::DECIMAL(28, 4) <> 0
UNION ALL
SELECT * FROM bronze_order_items WHERE quantity > 0 AND totalitemprice_ngn IS NULL
