-- uses: _warehouse_lines
SELECT f[1] AS orderitemid, f[2] AS orderid, f[3] AS productid,
       try_cast(num[4] AS INTEGER) AS quantity,
       try_cast(num[5] AS DECIMAL(18, 4)) AS unitpriceatpurchase_ngn,
       try_cast(num[6] AS DECIMAL(18, 4)) AS totalitemprice_ngn, f[7] AS returnstatus
FROM _warehouse_lines
WHERE feed = 'order_items' AND reason IS NULL
