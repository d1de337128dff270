-- uses: _shop_lines
SELECT productid, supplierid, if(stockquantity > 0, stockquantity, 0) AS stock_on_hand,
       ifnull(units, 0) AS demand_units,
       round(9000 * stock_on_hand::BIGINT // units * 0.01, 1) AS cover_days
FROM direct_products
LEFT JOIN (
    SELECT productid, sum(quantity)::BIGINT AS units
    FROM _shop_lines
    WHERE quantity > 0 AND orderdate::DATE BETWEEN last_day - 89 AND last_day
    GROUP BY productid
) USING (productid)
