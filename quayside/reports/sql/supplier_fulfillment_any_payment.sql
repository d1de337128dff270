-- uses: _supplier_lines
SELECT * EXCLUDE (any_payment) REPLACE (any_payment AS cancel_dueto_notpaid)
FROM _supplier_lines
ORDER BY 2 DESC, 3 DESC
