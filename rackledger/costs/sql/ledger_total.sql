-- uses: ledger_lines
SELECT nullif(round(sum(net_cost_usd), 6), 0) AS divisor FROM ledger_lines
