-- The direct track's orders with lower-cased labels, their delay and their customer's cohort.
SELECT o.*, lower(shippingcity) AS city, lower(shippingmethod) AS method,
       lower(orderstatus) AS status, lower(orderstatus) = 'cancelled' AS cancelled,
       lower(shippingcity) = 'port harcourt' AS in_market,
       date_trunc('month', orderdate)::DATE AS order_month,
       (actualdeliverydate::DATE - expecteddeliverydate::DATE)::INTEGER AS delay,
       c.customerid IS NOT NULL AS known_customer, registrationdate,
       (registrationdate >= TIMESTAMP '2024-03-01') IS TRUE AS is_new,
       (max(orderdate) OVER ())::DATE AS last_day
FROM direct_orders AS o LEFT JOIN direct_customers AS c ON c.customerid = o.customerid
