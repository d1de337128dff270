-- uses: _product_cleansing
SELECT * EXCLUDE (raw) FROM _product_cleansing
