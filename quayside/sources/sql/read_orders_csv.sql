-- uses: _warehouse_lines
SELECT f[1] AS orderid, f[2] AS customerid, f[3] AS orderdate, f[4] AS shipdate,
       f[5] AS expecteddeliverydate, f[6] AS actualdeliverydate, f[7] AS orderstatus,
       f[8] AS shippingmethod, try_cast(num[9] AS DECIMAL(18, 4)) AS shippingcost_ngn,
       f[10] AS shippingaddress, f[11] AS shippingcity, f[12] AS shippingstate,
       f[13] AS shippingpostalcode, f[14] AS shippingcountry, f[15] AS paymentmethod,
       f[16] AS paymentstatus, f[17] AS discountcode,
       try_cast(num[18] AS DECIMAL(18, 4)) AS discountamount_ngn,
       try_cast(num[19] AS DECIMAL(18, 4)) AS totalamount_ngn
FROM _warehouse_lines
WHERE feed = 'orders' AND reason IS NULL
