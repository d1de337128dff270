WITH days AS (
    SELECT orderid, orderdate::DATE AS ordered, shipdate::DATE AS shipped,
           expecteddeliverydate::DATE AS promised, actualdeliverydate::DATE AS delivered
    FROM direct_orders
)
SELECT orderid, 'shipped_before_ordered' AS conflict, (ordered - shipped)::INTEGER AS days_too_early
FROM days WHERE shipped < ordered
UNION ALL
SELECT orderid, 'promised_before_ordered', (ordered - promised)::INTEGER
FROM days WHERE promised < ordered
UNION ALL
SELECT orderid, 'delivered_before_ordered', (ordered - delivered)::INTEGER
FROM days WHERE delivered < ordered
UNION ALL
SELECT orderid, 'delivered_before_shipped', (shipped - delivered)::INTEGER
FROM days WHERE delivered < shipped
