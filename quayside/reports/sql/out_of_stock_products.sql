-- uses: _fixed_products
SELECT productid, productname, category, stockquantity AS outofstockcount
FROM _fixed_products
WHERE lower(productstatus) = 'outofstock'
ORDER BY 4 DESC NULLS LAST
