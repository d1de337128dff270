-- uses: _shop_lines
SELECT orderitemid, orderid, productid, quantity,
       least(quantity, greatest(ifnull(stockquantity, 0) - ifnull(sum(quantity) OVER ahead, 0), 0))
           ::INTEGER AS allocated_units,
       quantity - allocated_units AS short_units
FROM _shop_lines
WHERE quantity > 0 AND status IN ('pending', 'processing')
WINDOW ahead AS (
    PARTITION BY productid ORDER BY orderdate NULLS LAST, orderitemid
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
