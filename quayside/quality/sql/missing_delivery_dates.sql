SELECT lower(orderstatus) AS orderstatus, count(*) AS missing_delivery_dates
FROM direct_orders
WHERE actualdeliverydate - expecteddeliverydate IS NULL
GROUP BY 1
