-- uses: billing_facts, pool_facts
SELECT billing_line_id, pool_id, charge_type,
    concat_ws(',',
        if(b.team_id_normalized <> p.team_id, 'team', NULL),
        if(b.contract_id IS NOT NULL AND b.contract_id IS DISTINCT FROM p.contract_id, 'contract', NULL),
        if(b.procurement_model <> p.procurement_model, 'procurement', NULL),
        if(period_days > 0 AND (usage_start_date < start_date OR usage_end_date > end_date), 'lifetime', NULL)
    ) AS conflicts,
    b.team_id_normalized AS billed_team_id, p.team_id AS inventory_team_id,
    b.contract_id AS billed_contract_id, p.contract_id AS inventory_contract_id,
    b.procurement_model AS billed_procurement_model, p.procurement_model AS inventory_procurement_model,
    if(charge_type <> 'UnusedCommitment', net_cost_usd, 0) AS ledger_usd
FROM billing_facts b JOIN pool_facts p USING (pool_id)
WHERE conflicts <> ''
