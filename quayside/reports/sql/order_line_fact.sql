-- uses: clean_order_items, clean_orders, clean_products
SELECT orderitemid, orderid, productid, quantity, totalitemprice_ngn, returnstatus, customerid,
       shippingcity, orderstatus, paymentstatus, supplierid, productstatus, stockhealth,
       date_trunc('month', orderdate)::DATE AS order_month,
       (actualdeliverydate::DATE - expecteddeliverydate)::INTEGER AS delay_days
FROM clean_order_items JOIN clean_orders USING (orderid) JOIN clean_products USING (productid)
