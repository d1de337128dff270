-- uses: _delivery_statuses
SELECT * EXCLUDE (shippingcity) FROM _delivery_statuses WHERE shippingcity = 'Port Harcourt'
