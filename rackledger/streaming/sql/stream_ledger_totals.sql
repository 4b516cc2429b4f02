-- uses: billing_facts
SELECT invoice_month, team_id, count(*) FILTER (charge_type <> 'UnusedCommitment') AS ledger_rows,
    round(coalesce(sum(net_cost_usd) FILTER (charge_type <> 'UnusedCommitment'), 0), 2) AS ledger_cost_usd,
    round(coalesce(sum(net_cost_usd) FILTER (charge_type = 'Credit'), 0), 2) AS credit_usd,
    round(coalesce(sum(net_cost_usd) FILTER (charge_type = 'UnusedCommitment'), 0), 2) AS unused_commitment_usd,
    max(recorded_at) AS last_recorded_at
FROM billing_facts GROUP BY ALL
