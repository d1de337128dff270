-- The direct track's order lines with their order and product.
-- uses: _shop_orders, _fixed_products
SELECT *, (lower(productstatus) = 'outofstock') IS TRUE AS stockout,
       lower(returnstatus) AS return_label
FROM direct_order_items JOIN _shop_orders USING (orderid) JOIN _fixed_products USING (productid)
