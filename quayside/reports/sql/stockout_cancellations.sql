-- uses: _shop_lines
SELECT lower(productname) AS productname, lower(category) AS category,
       count(DISTINCT orderid) AS cancelledorders
FROM _shop_lines
WHERE stockout AND cancelled AND in_market
GROUP BY 1, 2
HAVING cancelledorders > 100
ORDER BY 3 DESC
