-- uses: _shop_orders
SELECT ['On time / Early', '0-3 days late', '4-7 days late', '8+ days late'][
           1 + (delay > 0)::INTEGER + (delay > 3)::INTEGER + (delay > 7)::INTEGER
       ] AS delay_bucket,
       status AS orderstatus, count(*) AS total_orders
FROM _shop_orders
WHERE in_market AND is_new AND delay IS NOT NULL
GROUP BY 1, 2
