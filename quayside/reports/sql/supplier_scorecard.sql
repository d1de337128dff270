-- uses: _shop_lines
SELECT supplierid, suppliername, count(DISTINCT productid) AS productssupplied,
       count(*) FILTER (stockout) AS productsoutofstock,
       count(*) FILTER (stockquantity < 0) AS negativestockcases,
       count(*) FILTER (cancelled) AS cancelledorders,
       count(*) FILTER (cancelled AND stockout) AS cancelledduetostockout,
       count(*) FILTER (cancelled AND actualdeliverydate > expecteddeliverydate)
           AS cancelledduetodelay,
       count(*) FILTER (return_label IN ('approved', 'completed')) AS totalreturns,
       count(*) FILTER (return_label = 'approved') AS approvedreturns,
       count(*) FILTER (return_label = 'completed') AS completedreturns
FROM _shop_lines JOIN direct_suppliers USING (supplierid)
WHERE in_market AND is_new
GROUP BY ALL
ORDER BY (cancelledduetostockout, productsoutofstock) DESC
