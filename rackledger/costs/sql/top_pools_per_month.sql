-- uses: ledger_lines
WITH costs AS (
    SELECT invoice_month, pool_id, round(sum(net_cost_usd), 2) AS cost_usd
    FROM ledger_lines WHERE real_month AND net_cost_usd IS NOT NULL AND pool_id IS NOT NULL GROUP BY ALL
)
SELECT invoice_month, row_number() OVER (PARTITION BY invoice_month ORDER BY cost_usd DESC, pool_id)::INT AS cost_rank,
    pool_id, cost_usd,
    100 * cost_usd / nullif(round(sum(cost_usd) OVER (PARTITION BY invoice_month), 2), 0) AS month_share_pct
FROM costs QUALIFY cost_rank <= 10
