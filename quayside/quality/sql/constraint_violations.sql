-- uses: _bronze_columns, _bronze_values
WITH declared(table_name, column_name, is_key, required, width, parent) AS (
    VALUES ('suppliers', 'supplierid', true, true, 20, NULL),
           ('suppliers', 'suppliername', false, true, 100, NULL),
           ('products', 'productid', true, true, 20, NULL),
           ('products', 'productname', false, true, 255, NULL),
           ('products', 'category', false, true, 100, NULL),
           ('products', 'supplierid', false, true, 20, 'suppliers'),
           ('products', 'unitprice', false, true, NULL, NULL),
           ('products', 'productstatus', false, false, 50, NULL),
           ('products', 'launchdate', false, true, NULL, NULL),
           ('customers', 'customerid', true, true, 50, NULL),
           ('customers', 'city', false, false, 50, NULL),
           ('customers', 'customersegment', false, false, 50, NULL),
           ('orders', 'orderid', true, true, 20, NULL),
           ('orders', 'customerid', false, true, 20, 'customers'),
           ('orders', 'orderstatus', false, true, 50, NULL),
           ('orders', 'shippingmethod', false, true, 50, NULL),
           ('orders', 'shippingcity', false, true, 50, NULL),
           ('orders', 'paymentstatus', false, false, 50, NULL),
           ('orders', 'totalamount_ngn', false, true, NULL, NULL),
           ('order_items', 'orderitemid', true, true, 20, NULL),
           ('order_items', 'orderid', false, true, 20, 'orders'),
           ('order_items', 'productid', false, true, 20, 'products'),
           ('order_items', 'quantity', false, true, NULL, NULL),
           ('order_items', 'unitpriceatpurchase_ngn', false, true, NULL, NULL),
           ('order_items', 'returnstatus', false, false, 50, NULL)
),
counted AS (SELECT *, count(*) AS copies FROM _bronze_values GROUP BY ALL),
tested AS (
    SELECT d.table_name, d.column_name,
           if(is_key, ifnull(sum(v.copies) FILTER (v.copies > 1), 0), NULL) AS primary_key,
           if(parent IS NULL, NULL, ifnull(sum(v.copies) FILTER (p.value IS NULL), 0))
               AS foreign_key,
           if(required, row_count - ifnull(sum(v.copies), 0), NULL) AS not_null,
           if(width IS NULL, NULL, ifnull(sum(v.copies) FILTER (len(v.value) > width), 0))
               AS max_length
    FROM declared AS d
    JOIN _bronze_columns USING (table_name, column_name)
    LEFT JOIN counted AS v USING (table_name, column_name)
    LEFT JOIN counted AS p
        ON p.table_name = parent AND p.column_name = d.column_name AND p.value = v.value
    GROUP BY d.table_name, d.column_name, is_key, required, width, parent, row_count
)
SELECT table_name, column_name, rule, found::BIGINT AS violating_rows
FROM tested
UNPIVOT (found FOR rule IN (primary_key, foreign_key, not_null, max_length))
