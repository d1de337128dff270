-- uses: clean_orders
SELECT orderid, paymentstatus, ifnull(lines, 0) AS line_count,
       ifnull(amount, 0)::DECIMAL(28, 4) AS line_sum_ngn,
       shippingcost_ngn, discountamount_ngn, totalamount_ngn,
       (totalamount_ngn - line_sum_ngn - shippingcost_ngn + discountamount_ngn)::DECIMAL(30, 4)
           AS difference_ngn
FROM clean_orders
LEFT JOIN (
    SELECT orderid, count(*) AS lines, sum(totalitemprice_ngn) AS amount
    FROM bronze_order_items
    GROUP BY orderid
) USING (orderid)
