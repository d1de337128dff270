-- Orders of known customers in every city, with cohort and delivery status.
-- uses: _flagged_orders, clean_customers
SELECT orderid, customerid, if(registrationdate > DATE '2024-03-01', 'New', 'Existing') AS cohort,
       if(orderstatus = 'CANCELLED', 1, 0) AS is_cancelled, delay_days,
       CASE
           WHEN is_late THEN 'Late delivery'
           WHEN actualdeliverydate IS NOT NULL THEN 'Intime delivey'
           WHEN expecteddeliverydate IS NOT NULL THEN 'Not deliverd'
           ELSE 'Cancelled'
       END AS delivery_status,
       shippingcity
FROM _flagged_orders JOIN clean_customers USING (customerid)
