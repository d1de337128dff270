-- uses: _order_item_cleansing
SELECT * EXCLUDE (raw) FROM _order_item_cleansing
