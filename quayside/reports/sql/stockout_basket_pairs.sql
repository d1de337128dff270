-- uses: _shop_lines
WITH baskets AS (
    SELECT DISTINCT orderid, cancelled, productid, stockout FROM _shop_lines WHERE in_market
)
SELECT a.productid AS stockout_productid, b.productid AS companion_productid,
       count(*) AS shared_orders, count(*) FILTER (a.cancelled) AS cancelled_orders,
       round(100000 * cancelled_orders // shared_orders * 0.001, 2) AS cancel_rate
FROM baskets AS a JOIN baskets AS b USING (orderid)
WHERE a.stockout AND NOT b.stockout
GROUP BY 1, 2
HAVING cancelled_orders > 0
