-- uses: _shop_lines
SELECT round(1000 * sum(stockquantity)::BIGINT // count(stockquantity) * 0.001, 2) AS avg_stock
FROM _shop_lines
WHERE in_market
