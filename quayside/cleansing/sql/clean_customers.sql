-- uses: _customer_cleansing
SELECT * EXCLUDE (raw) FROM _customer_cleansing
