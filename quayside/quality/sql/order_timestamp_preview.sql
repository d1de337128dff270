-- uses: _order_cleansing
SELECT *, count(*) AS row_count
FROM (
    SELECT unnest(['orderdate', 'shipdate', 'actualdeliverydate']) AS column_name,
           unnest([raw.orderdate, raw.shipdate, raw.actualdeliverydate]) AS raw_value,
           unnest([orderdate, shipdate, actualdeliverydate]) AS parsed_value
    FROM _order_cleansing
)
WHERE regexp_replace(raw_value, '\d', '0', 'g') <> '0000-00-00 00:00:00'
GROUP BY ALL
