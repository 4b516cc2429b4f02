-- uses: ledger_lines
SELECT *, lag(cost_usd) OVER months AS previous_cost_usd, cost_usd / nullif(lag(cost_usd) OVER months, 0) - 1 AS growth,
    sum(cost_usd) OVER months AS running_cost_usd
FROM (
    SELECT invoice_month, round(sum(net_cost_usd), 2) AS cost_usd
    FROM ledger_lines WHERE real_month AND net_cost_usd IS NOT NULL GROUP BY ALL
)
WINDOW months AS (ORDER BY invoice_month)
