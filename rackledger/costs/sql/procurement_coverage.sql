-- uses: line_days
WITH parts AS (
    SELECT usage_month, team_id, billed_gpu_hours * part AS hours, net_cost_usd * part AS cost,
        charge_type = 'UnusedCommitment' AS memo, if(memo, NULL, procurement_model) AS model
    FROM line_days WHERE day IS NOT NULL AND charge_type IN ('Usage', 'Commitment', 'UnusedCommitment')
)
SELECT usage_month, team_id,
    coalesce(sum(hours) FILTER (model = 'Reserved'), 0) AS reserved_hours,
    coalesce(sum(hours) FILTER (model = 'SavingsPlan'), 0) AS savings_plan_hours,
    coalesce(sum(hours) FILTER (model = 'OnDemand'), 0) AS on_demand_hours,
    coalesce(sum(hours) FILTER (model = 'Owned'), 0) AS owned_hours,
    coalesce(sum(hours) FILTER (memo), 0) AS unused_hours,
    coalesce(sum(cost) FILTER (memo), 0) AS unused_usd,
    100 * (reserved_hours + savings_plan_hours) / nullif(reserved_hours + savings_plan_hours + on_demand_hours, 0)
        AS coverage_pct,
    100 * unused_hours / nullif(reserved_hours + savings_plan_hours, 0) AS unused_pct
FROM parts GROUP BY usage_month, team_id
