-- Each update once, cleaned like an order.
WITH bronze_orders AS (SELECT DISTINCT * FROM order_updates)
SELECT * FROM ({{clean_orders}})
