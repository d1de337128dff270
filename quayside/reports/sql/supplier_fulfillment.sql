-- uses: _supplier_lines
SELECT * EXCLUDE (any_payment) FROM _supplier_lines ORDER BY 2 DESC, 3 DESC
