-- uses: _warehouse_lines
SELECT feed, filename, rawline, reason FROM _warehouse_lines WHERE reason IS NOT NULL
