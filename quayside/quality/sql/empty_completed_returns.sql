SELECT *
FROM bronze_order_items
WHERE returnstatus = 'Completed' AND totalitemprice_ngn IS NULL AND (quantity > 0) IS NOT TRUE
