SELECT count(*) FILTER (registrationdate >= TIMESTAMP '2024-03-01') AS customer_acquired_2024
FROM direct_customers
