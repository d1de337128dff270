-- Each order, cleaned, beside the `raw` row it came from.
WITH prepared AS (
    SELECT *, raw,
           list_transform(
               [orderdate, shipdate, expecteddeliverydate, actualdeliverydate],
               lambda x: try_strptime(
                   regexp_extract(
                       upper(x),
                       '^ *(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4} \d\d:\d\d|\d{14}'
                           || '|\d\d-[A-Z]{3}-\d{4} \d\d:\d\d[AP]M) *$',
                       1
                   ),
                   ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M',
                    '%Y%m%d%H%M%S', '%d-%b-%Y %I:%M%p']
               )
           ) AS times,
           list_transform(
               [orderstatus, shippingmethod, paymentmethod, paymentstatus],
               lambda x: upper(trim(x, ' '))
           ) AS labels
    FROM bronze_orders AS raw
)
SELECT * EXCLUDE (times, labels) REPLACE (
           times[1] AS orderdate,
           times[2] AS shipdate,
           times[3]::DATE AS expecteddeliverydate,
           times[4] AS actualdeliverydate,
           replace(nullif(regexp_extract(
               labels[1],
               '^(DELIVERED|CANCEL|PENDING|RETURNED|SHIPPED|PARTIALLY SHIPPED|PROCESSING)'
           ), ''), 'CANCEL', 'CANCELLED') AS orderstatus,
           ifnull(
               nullif(regexp_extract(
                   labels[2], '^(STANDARD|INTERSTATE BUS|EXPRESS|LOCAL PICKUP \(PH ONLY\))'
               ), ''),
               if(labels[2] = 'STD.', 'STANDARD', labels[2])
           ) AS shippingmethod,
           ifnull(shippingcost_ngn, 0) AS shippingcost_ngn,
           ifnull(MAP {
               'CREDIT': 'CREDIT CARD', 'CASH': 'CASH ON DELIVERY (PH ONLY)',
               'BANK': 'BANK TRANSFER', 'USSD': 'USSD', 'CARD': 'CARD(PAYSTACK/FLUTTERWAVE)',
               'PAYPAL': 'PAYPAL'
           }[regexp_extract(labels[3], '^(CREDIT|CASH|BANK|USSD|CARD|PAYPAL)')], 'UNKNOWN')
               AS paymentmethod,
           ifnull(replace(
               nullif(regexp_extract(labels[4], '^(AUTHORIZED|PAID|FAILED|PENDING|REFUNDED)'), ''),
               'PENDING', 'PENDING PAYMENT'
           ), 'UNKNOWN') AS paymentstatus,
           ifnull(discountcode, 'UNAVAILABLE') AS discountcode,
           ifnull(discountamount_ngn, 0) AS discountamount_ngn,
           round(totalamount_ngn, 2)::DECIMAL(18, 2) AS totalamount_ngn
       )
FROM prepared
