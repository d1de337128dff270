-- uses: _shop_lines
WITH losses AS (
    SELECT productid, supplierid, sum(quantity)::BIGINT AS lost_units,
           sum(quantity * unitpriceatpurchase_ngn::DECIMAL(20, 2))::DECIMAL(30, 2) AS lost_ngn
    FROM _shop_lines
    WHERE stockout AND cancelled AND in_market AND quantity > 0 AND unitpriceatpurchase_ngn > 0
    GROUP BY ALL
)
SELECT *, rank() OVER worst_first AS loss_rank,
       round((100000 * sum((lost_ngn * 100)::HUGEINT) OVER worst_first
              // sum((lost_ngn * 100)::HUGEINT) OVER ())::BIGINT * 0.001, 2) AS cumulative_percent
FROM losses
WINDOW worst_first AS (ORDER BY lost_ngn DESC)
