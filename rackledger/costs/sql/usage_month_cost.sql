-- uses: line_days
SELECT billing_line_id, invoice_month, usage_month, pool_id, team_id, charge_type,
    nullif(count(day), 0)::INT AS days, sum(net_cost_usd * part) AS cost_usd
FROM line_days WHERE charge_type <> 'UnusedCommitment' AND net_cost_usd IS NOT NULL
GROUP BY line, billing_line_id, invoice_month, usage_month, pool_id, team_id, charge_type
