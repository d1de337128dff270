-- uses: clean_orders
SELECT shippingcity, count(*) AS total_orders,
       count(*) FILTER (orderstatus = 'CANCELLED') AS cancelled_orders,
       levenshtein(letters, 'portharcourt')::INTEGER AS edits,
       CASE
           WHEN edits = 0 THEN 'same_letters'
           WHEN letters = 'ph' THEN 'initials'
           WHEN letters LIKE 'portharcourt%' THEN 'starts_with'
           WHEN edits <= 2 THEN 'typo'
           ELSE 'other'
       END AS match_kind,
       shippingcity = 'Port Harcourt' AS in_warehouse_market,
       lower(shippingcity) = 'port harcourt' AS in_direct_market
FROM (
    SELECT *, lower(regexp_replace(shippingcity, '[^A-Za-z]', '', 'g')) AS letters FROM clean_orders
)
GROUP BY shippingcity, letters
