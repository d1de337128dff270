-- uses: _supplier_cleansing
SELECT * EXCLUDE (raw) FROM _supplier_cleansing
