-- Each order line, cleaned, beside the `raw` row it came from.
SELECT * EXCLUDE (amount) REPLACE (
           if(quantity < 0, 0, quantity) AS quantity,
           round(unitpriceatpurchase_ngn, 2)::DECIMAL(18, 2) AS unitpriceatpurchase_ngn,
           if(amount IS NULL OR amount = totalitemprice_ngn, totalitemprice_ngn,
              round(amount, 2)::DECIMAL(28, 4)) AS totalitemprice_ngn,
           ifnull(returnstatus, 'Unknown') AS returnstatus
       )
FROM (
    SELECT *, raw, quantity * unitpriceatpurchase_ngn::DECIMAL(28, 4) AS amount
    FROM bronze_order_items AS raw
)
