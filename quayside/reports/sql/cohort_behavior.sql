-- uses: _cohort_rates
SELECT * EXCLUDE (scope) FROM _cohort_rates WHERE scope = 'market'
