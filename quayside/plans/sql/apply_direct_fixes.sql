-- uses: _fixed_products
SELECT *
FROM (
    SELECT 'order_items', orderitemid, 'totalitemprice_ngn', NULL,
           try_cast(quantity * unitpriceatpurchase_ngn::DECIMAL(20, 2) AS DECIMAL(10, 2))::TEXT
    FROM direct_order_items
    WHERE totalitemprice_ngn IS NULL
    UNION ALL
    SELECT 'suppliers', supplierid, 'supplierrating', NULL, '0'
    FROM direct_suppliers
    WHERE supplierrating IS NULL
    UNION ALL
    SELECT 'products', productid, 'category', p.category, f.category
    FROM direct_products AS p JOIN _fixed_products AS f USING (productid)
) AS fixes(table_name, row_id, column_name, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value
