-- The newest update of each order, with the number of its updates.
-- uses: _clean_updates
SELECT *, count(*) OVER (PARTITION BY orderid) AS update_count
FROM _clean_updates
WHERE orderid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY changedat DESC, updateid DESC) = 1
