-- uses: _latest_updates
SELECT orderid, orderstatus, shippingcity, expecteddeliverydate,
       ((SELECT max(changedat)::DATE FROM order_updates) - expecteddeliverydate)::INTEGER
           AS days_overdue
FROM _latest_updates
WHERE orderstatus IN ('PENDING', 'PROCESSING', 'SHIPPED', 'PARTIALLY SHIPPED')
  AND expecteddeliverydate + 3 < (SELECT max(changedat)::DATE FROM order_updates)
