-- uses: _shop_lines
WITH sold AS (SELECT * FROM _shop_lines WHERE in_market AND quantity > 0),
top_sellers AS (
    SELECT productid FROM sold GROUP BY productid
    QUALIFY 5 * count(*) OVER (ORDER BY sum(quantity) DESC) <= count(*) OVER ()
)
SELECT order_month, count(*) AS top_seller_lines, count(*) FILTER (stockout) AS stockout_lines,
       count(*) FILTER (stockout AND cancelled) AS stockout_cancels,
       round(100000 * stockout_cancels // top_seller_lines * 0.001, 2) AS stockout_cancel_percent
FROM sold JOIN top_sellers USING (productid)
GROUP BY order_month
