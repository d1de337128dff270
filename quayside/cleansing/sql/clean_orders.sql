-- uses: _order_cleansing
SELECT * EXCLUDE (raw) FROM _order_cleansing
