-- Control totals per column of the raw tables.
-- uses: _bronze_columns, _bronze_values
SELECT table_name, column_name, row_count, row_count - count(value) AS null_count,
       if(is_number, NULL, ifnull(sum(len(value)), 0))::BIGINT AS total_chars,
       if(is_number, ifnull(sum(try_cast(value AS DECIMAL(18, 4))), 0), NULL) AS total_value
FROM (
    SELECT *, regexp_matches(column_name, '(_ngn|_kg|quantity|unitprice)$') AS is_number
    FROM _bronze_columns
)
LEFT JOIN _bronze_values USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, is_number
