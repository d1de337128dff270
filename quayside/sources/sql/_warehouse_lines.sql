-- The lines of the warehouse feeds, each with the reason to refuse it, if any.
-- uses: _csv_fields
SELECT lines.*,
       CASE
           WHEN len(f) IS DISTINCT FROM width THEN 'malformed'
           WHEN len(list_filter(
               amounts, lambda i: f[i] IS NOT NULL AND try_cast(num[i] AS DECIMAL(18, 4)) IS NULL
           )) > 0 THEN 'bad_number'
           WHEN feed = 'order_items' AND f[4] IS NOT NULL
                AND (try_cast(num[4] AS INTEGER) IS NULL OR f[4] LIKE '%.%') THEN 'bad_number'
       END AS reason
FROM _csv_fields AS lines
JOIN (
    VALUES ('suppliers', 8, []), ('products', 9, [5, 6, 9]), ('customers', 12, []),
           ('orders', 19, [9, 18, 19]), ('order_items', 7, [5, 6])
) AS layouts(feed, width, amounts) USING (feed)
