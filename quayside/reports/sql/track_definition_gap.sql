-- uses: clean_customers, _product_cleansing, _flagged_orders
SELECT topic, a IS TRUE AS warehouse_flag, b IS TRUE AS direct_flag, count(*) AS row_count
FROM (
    SELECT 'new_customer', registrationdate > '2024-03-01', registrationdate >= '2024-03-01'
    FROM clean_customers
    UNION ALL
    SELECT 'out_of_stock', productstatus = 'OUTOFSTOCK',
           lower(trim(raw.productstatus, ' ')) = 'outofstock'
    FROM _product_cleansing
    UNION ALL
    SELECT 'late_order', is_late, delay_days > 3 FROM _flagged_orders
    UNION ALL
    SELECT 'returned_line', returnstatus = 'Completed',
           lower(trim(returnstatus, ' ')) IN ('approved', 'completed')
    FROM bronze_order_items
) AS flags(topic, a, b)
GROUP BY ALL
