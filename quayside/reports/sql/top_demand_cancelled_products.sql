-- uses: _troubled_products
SELECT * EXCLUDE (cancels)
FROM _troubled_products
ORDER BY (cancels, cancel_rate_percent, payment_issue_cancels) DESC
