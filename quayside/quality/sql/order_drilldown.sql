-- uses: clean_orders, clean_products
SELECT o.orderid, paymentstatus, discountamount_ngn, totalamount_ngn, i.* EXCLUDE (orderid),
       productname, unitprice, productstatus
FROM clean_orders AS o
LEFT JOIN bronze_order_items AS i ON i.orderid = o.orderid
LEFT JOIN clean_products AS p ON p.productid = i.productid
WHERE o.orderid = 'ORD00596'
