SELECT orderid, paymentstatus
FROM direct_orders
WHERE lower(orderstatus) = 'cancelled' AND COLUMNS('date$') IS NULL
