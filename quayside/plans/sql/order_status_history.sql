-- uses: _clean_updates
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY changedat, updateid) AS step,
           step - row_number() OVER (PARTITION BY orderid, orderstatus ORDER BY changedat, updateid)
               AS island
    FROM _clean_updates
    WHERE orderid IS NOT NULL
)
SELECT orderid, (row_number() OVER runs)::INTEGER AS version, orderstatus,
       min(changedat) AS valid_from, lead(min(changedat)) OVER runs AS valid_to,
       count(*) AS update_count
FROM islands
GROUP BY orderid, orderstatus, island
WINDOW runs AS (PARTITION BY orderid ORDER BY min(step))
