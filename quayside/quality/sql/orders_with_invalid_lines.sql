-- uses: clean_orders, invalid_quantity_lines
SELECT * FROM clean_orders SEMI JOIN invalid_quantity_lines USING (orderid)
