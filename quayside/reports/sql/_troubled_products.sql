-- The market's products in demand that are often cancelled.
-- uses: clean_orders, clean_products
WITH market_lines AS (
    SELECT productid, orderstatus = 'CANCELLED' AS lost, paymentstatus
    FROM bronze_order_items JOIN clean_orders USING (orderid)
    WHERE shippingcity = 'Port Harcourt'
),
counts AS (
    SELECT productid, productname, count(*) AS n, count(*) FILTER (lost) AS cancels,
           count(*) FILTER (lost AND productstatus = 'OUTOFSTOCK') AS stockout,
           count(*) FILTER (lost AND stockhealth = 'Null Stock') AS missing,
           count(*) FILTER (lost AND stockhealth = 'Negative Stock') AS negative,
           count(*) FILTER (lost AND productstatus = 'ACTIVE' AND paymentstatus <> 'PAID') AS unpaid
    FROM market_lines JOIN clean_products USING (productid)
    GROUP BY productid, productname
    QUALIFY 5 * count(*) OVER (ORDER BY n DESC) <= count(*) OVER ()
)
SELECT productid, productname, n AS total_orders,
       round(100000 * n // (SELECT count(*) FROM market_lines) * 0.001, 2) AS total_orders_percent,
       round(100000 * cancels // n * 0.001, 2) AS cancel_rate_percent,
       stockout AS outofstock_cancels,
       round(100000 * stockout // n * 0.001, 2) AS outofstock_cancels_rate_percent,
       missing AS missing_stock_cancels, negative AS invalid_stock_cancels,
       unpaid AS payment_issue_cancels, cancels
FROM counts
WHERE cancel_rate_percent > 20
