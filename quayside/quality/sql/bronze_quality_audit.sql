-- uses: duplicate_keys, padded_values, orphan_rows, date_format_violations, _bronze_columns
-- uses: negative_price_products, invalid_quantity_lines, line_total_mismatches
WITH checks AS (
    SELECT check_name, unnest(examined) AS table_name
    FROM (
        VALUES ('duplicate_keys', ['customers', 'orders', 'products', 'suppliers']),
               ('padded_values', ['customers', 'orders', 'products', 'suppliers']),
               ('orphan_rows', ['orders', 'products']),
               ('date_format_violations', ['orders', 'products']),
               ('negative_price_products', ['products']),
               ('invalid_quantity_lines', ['order_items']),
               ('line_total_mismatches', ['order_items'])
    ) AS scopes(check_name, examined)
),
flagged(check_name, table_name, found) AS (
    SELECT 'duplicate_keys', table_name, row_count FROM duplicate_keys
    UNION ALL
    SELECT 'padded_values', table_name, row_count FROM padded_values WHERE table_name <> 'orders'
    UNION ALL
    SELECT 'padded_values', 'orders', 1 FROM bronze_orders
    WHERE list_bool_or(list_transform(
        [shippingmethod, paymentmethod, shippingstate, paymentstatus],
        lambda x: regexp_matches(x, '^ | $')
    ))
    UNION ALL SELECT 'orphan_rows', table_name, 1 FROM orphan_rows
    UNION ALL
    SELECT 'date_format_violations', table_name, 1 FROM date_format_violations
    WHERE table_name = 'products'
    UNION ALL
    SELECT 'date_format_violations', 'orders', 1 FROM bronze_orders
    WHERE list_bool_or(list_transform(
        [orderdate, shipdate, actualdeliverydate, expecteddeliverydate || ' 00:00:00'],
        lambda x: regexp_replace(x, '\d', '0', 'g') <> '0000-00-00 00:00:00'
    ))
    UNION ALL SELECT 'negative_price_products', 'products', 1 FROM negative_price_products
    UNION ALL SELECT 'invalid_quantity_lines', 'order_items', 1 FROM invalid_quantity_lines
    UNION ALL SELECT 'line_total_mismatches', 'order_items', 1 FROM line_total_mismatches
)
SELECT check_name, table_name, row_count AS checked_rows,
       ifnull(sum(found), 0)::BIGINT AS offending_rows, offending_rows = 0 AS passed
FROM checks
JOIN (SELECT DISTINCT table_name, row_count FROM _bronze_columns) USING (table_name)
LEFT JOIN flagged USING (check_name, table_name)
GROUP BY check_name, table_name, row_count
