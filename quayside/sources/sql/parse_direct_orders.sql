-- uses: _direct_lines
SELECT t[1] AS orderid, t[2] AS customerid, moment[3] AS orderdate, moment[4] AS shipdate,
       month_first[5] AS expecteddeliverydate, moment[6] AS actualdeliverydate,
       t[7] AS orderstatus, t[8] AS shippingmethod,
       try_cast(num[9] AS DECIMAL(15, 4)) AS shippingcost_ngn, t[10] AS shippingcity,
       nullif(t[11], '') AS paymentstatus, try_cast(num[12] AS DECIMAL(15, 4)) AS totalamount_ngn,
       nullif(t[13], '') AS shippingtype
FROM _direct_lines
WHERE feed = 'orders_slim' AND len(t) = 13
