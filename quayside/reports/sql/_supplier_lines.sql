-- The supplier report, with the cancelled lines of active products whatever their payment.
-- uses: order_line_fact, clean_suppliers
WITH lines AS (
    SELECT *, orderstatus = 'CANCELLED' AS lost, productstatus = 'OUTOFSTOCK' AS stockout,
           lost AND productstatus = 'ACTIVE' AS lost_active
    FROM order_line_fact JOIN clean_suppliers USING (supplierid)
    WHERE shippingcity = 'Port Harcourt'
)
SELECT supplierid, count(*) AS products_supplied,
       count(*) FILTER (stockout) AS products_outofstock_count,
       count(*) FILTER (lost) AS total_cancelled_products,
       count(*) FILTER (lost AND stockout) AS cancel_dueto_outofstock,
       count(*) FILTER (lost_active AND paymentstatus <> 'PAID') AS cancel_dueto_notpaid,
       count(*) FILTER (lost_active AND delay_days > 0) AS due_to_delays_cancel,
       count(*) FILTER (returnstatus = 'Completed') AS total_returned,
       count(*) FILTER (returnstatus = 'Approved') AS total_return_approved,
       count(*) FILTER (stockhealth = 'Negative Stock') AS total_invalid_stocks,
       count(*) FILTER (lost_active) AS any_payment
FROM lines
GROUP BY supplierid
