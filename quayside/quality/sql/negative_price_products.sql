SELECT *
FROM bronze_products
QUALIFY productid IS NOT NULL AND min(unitprice) OVER (PARTITION BY productid) < 0
