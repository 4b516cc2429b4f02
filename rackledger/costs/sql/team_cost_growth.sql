-- uses: ledger_lines
WITH months AS (
    SELECT team_id, invoice_month, round(sum(net_cost_usd), 2) AS cost_usd
    FROM ledger_lines WHERE real_month AND net_cost_usd IS NOT NULL GROUP BY ALL
)
SELECT *, lag(cost_usd) OVER team AS previous_cost_usd, cost_usd / nullif(lag(cost_usd) OVER team, 0) - 1 AS growth,
    sum(cost_usd) OVER team AS running_cost_usd
FROM months WINDOW team AS (PARTITION BY team_id ORDER BY invoice_month)
