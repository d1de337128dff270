-- uses: _direct_lines
SELECT t[1] AS orderitemid, t[2] AS orderid, t[3] AS productid,
       try_cast(try_cast(num[4] AS DECIMAL(18, 0)) AS INTEGER) AS quantity,
       try_cast(num[5] AS DECIMAL(10, 2)) AS unitpriceatpurchase_ngn,
       try_cast(num[6] AS DECIMAL(10, 2)) AS totalitemprice_ngn,
       nullif(trim(t[7], ' '), '') AS returnstatus
FROM _direct_lines
WHERE feed = 'order_items' AND len(t) = 7
