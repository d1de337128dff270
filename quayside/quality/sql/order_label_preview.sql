-- uses: _order_cleansing
SELECT *, count(*) AS row_count
FROM (
    SELECT unnest(['orderstatus', 'shippingmethod', 'paymentmethod', 'paymentstatus']),
           unnest([raw.orderstatus, raw.shippingmethod, raw.paymentmethod, raw.paymentstatus]),
           unnest([orderstatus, shippingmethod, paymentmethod, paymentstatus])
    FROM _order_cleansing
) AS cells(column_name, raw_value, clean_value)
GROUP BY ALL
