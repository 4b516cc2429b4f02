-- uses: billing_facts
SELECT contract_id, count(DISTINCT team_id) AS teams, count(DISTINCT pool_id) AS pools,
    coalesce(sum(billed_gpu_hours) FILTER (charge_type <> 'UnusedCommitment'), 0) AS committed_hours,
    coalesce(sum(billed_gpu_hours) FILTER (charge_type = 'UnusedCommitment'), 0) AS unused_hours,
    coalesce(sum(gross_cost_usd) FILTER (charge_type <> 'UnusedCommitment'), 0) AS list_cost_usd,
    coalesce(sum(net_cost_usd) FILTER (charge_type <> 'UnusedCommitment'), 0) AS paid_usd,
    if(committed_hours > 0, least(greatest(1 - unused_hours / committed_hours, 0), 1), NULL) AS used_share,
    list_cost_usd * used_share - paid_usd AS benefit_usd
FROM billing_facts
WHERE contract_id IS NOT NULL AND procurement_model IN ('Reserved', 'SavingsPlan')
    AND charge_type IN ('Usage', 'Commitment', 'UnusedCommitment')
GROUP BY contract_id
