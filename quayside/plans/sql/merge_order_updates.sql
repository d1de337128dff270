-- uses: clean_orders, _latest_updates
SELECT * FROM clean_orders ANTI JOIN _latest_updates USING (orderid)
UNION ALL BY NAME
SELECT * EXCLUDE (exportedat, update_count) FROM _latest_updates
