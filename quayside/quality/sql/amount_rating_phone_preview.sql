-- uses: _order_cleansing, _supplier_cleansing
SELECT *, count(*) AS row_count
FROM (
    SELECT 'totalamount_ngn', raw.totalamount_ngn::TEXT, totalamount_ngn::TEXT FROM _order_cleansing
    UNION ALL
    SELECT 'supplierrating', raw.supplierrating, supplierrating::TEXT FROM _supplier_cleansing
    UNION ALL
    SELECT 'phone', raw.phone, phone FROM _supplier_cleansing
) AS cells(column_name, raw_value, clean_value)
GROUP BY ALL
