-- uses: _troubled_products
SELECT * EXCLUDE (cancels, total_orders_percent, payment_issue_cancels)
FROM _troubled_products
ORDER BY cancel_rate_percent DESC, cancels
