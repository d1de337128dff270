-- uses: _clean_updates, clean_products
SELECT productid, count(DISTINCT orderid) AS cancelled_orders, min(changedat) AS first_cancelled_at,
       max(changedat) AS last_cancelled_at
FROM _clean_updates JOIN bronze_order_items USING (orderid) JOIN clean_products USING (productid)
WHERE shippingcity = 'Port Harcourt' AND orderstatus = 'CANCELLED' AND productstatus = 'OUTOFSTOCK'
GROUP BY productid
