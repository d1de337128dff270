-- uses: _shop_orders
WITH timed AS (
    SELECT trim(city, ' ') AS city, trim(method, ' ') AS method, delay > 3 AS late,
           orderdate <= shipdate AND shipdate <= actualdeliverydate AS in_sequence,
           if(in_sequence, date_sub('minute', orderdate, shipdate), NULL) AS handling,
           if(in_sequence, date_sub('minute', shipdate, actualdeliverydate), NULL) AS transit
    FROM _shop_orders
    WHERE delay IS NOT NULL
),
means AS (
    SELECT city, method, late, grouping(city) = 1 AS anywhere, count(*) AS orders,
           count(*) - count(handling) AS untimed,
           round((1000 * sum(handling) // (60 * count(handling)))::BIGINT * 0.001, 2) AS handling,
           round((1000 * sum(transit) // (60 * count(transit)))::BIGINT * 0.001, 2) AS transit
    FROM timed
    GROUP BY GROUPING SETS ((city, method, late), (late))
),
usual AS (FROM means WHERE anywhere AND NOT late),
routes AS (
    SELECT city, method AS shippingmethod,
           coalesce(punctual.orders, 0) AS on_time_orders, coalesce(slow.orders, 0) AS late_orders,
           coalesce(punctual.untimed, 0) + coalesce(slow.untimed, 0) AS untimed_orders,
           punctual.handling AS on_time_handling_hours, slow.handling AS late_handling_hours,
           punctual.transit AS on_time_transit_hours, slow.transit AS late_transit_hours,
           slow.handling - coalesce(punctual.handling, (SELECT handling FROM usual)) AS held,
           slow.transit - coalesce(punctual.transit, (SELECT transit FROM usual)) AS carried
    FROM (FROM means WHERE NOT anywhere AND NOT late) AS punctual
    FULL JOIN (FROM means WHERE NOT anywhere AND late) AS slow USING (city, method)
)
SELECT * EXCLUDE (held, carried),
       CASE WHEN held > greatest(carried, 0) THEN 'handling' WHEN carried > 0 THEN 'transit' END
           AS bottleneck
FROM routes
