SELECT * FROM bronze_order_items WHERE quantity <= 0
