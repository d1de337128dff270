-- Each data line with every field also read as a time, a month-first day and a year-first day.
-- uses: _csv_fields
SELECT *,
       list_transform(t, lambda x: try_strptime(
           regexp_extract(x, '^ *(\d\d?/\d\d?/\d{4} \d\d?:\d\d) *$', 1), '%m/%d/%Y %H:%M'
       )) AS moment,
       list_transform(t, lambda x: try_strptime(
           regexp_extract(x, '^ *(\d\d?/\d\d?/\d{4}) *$', 1), '%m/%d/%Y'
       )) AS month_first,
       list_transform(t, lambda x: try_strptime(
           regexp_extract(x, '^ *(\d{4}/\d\d?/\d\d?) *$', 1), '%Y/%m/%d'
       )) AS year_first
FROM _csv_fields
WHERE feed IN ('suppliers_slim', 'products', 'customers_slim', 'orders_slim', 'order_items')
