-- Each data line with its fields `f`, null if its quoting is broken. In `t` no field is null.
WITH lines AS (
    SELECT feed, filename, regexp_replace(rawline, '\r$', '') AS rawline
    FROM source_csv_lines
    WHERE lineno > 1
),
tokens AS (
    SELECT *, regexp_extract_all(rawline || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens FROM lines
)
SELECT feed, filename, rawline,
       CASE WHEN array_to_string(tokens, ',') = rawline THEN list_transform(
           tokens, lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), nullif(x, ''))
       ) END AS f,
       list_transform(f, lambda x: coalesce(x, '')) AS t,
       list_transform(
           f, lambda x: if(regexp_full_match(x, ' *[+-]?\d+(\.\d+)? *'), trim(x, ' '), NULL)
       ) AS num
FROM tokens
