-- uses: classified_cost, usage_facts
WITH contracts AS (
    SELECT l.contract_id, usage_month, l.team_id,
        coalesce(sum(net_cost_usd * part) FILTER (charge_type = 'UnusedCommitment'), 0) AS idle,
        coalesce(sum(billed_gpu_hours * part) FILTER (charge_type IN ('Usage', 'Commitment')), 0)
            - coalesce(sum(billed_gpu_hours * part) FILTER (charge_type = 'UnusedCommitment'), 0) AS net_hours,
        if(net_hours < 0.0001, 0, net_hours) AS used
    FROM line_days l JOIN pool_facts USING (pool_id)
    WHERE product_id <> 'PRD-SHARED' AND l.contract_id IS NOT NULL
    GROUP BY l.contract_id, usage_month, l.team_id
), parts AS (
    SELECT usage_month, team_id, cost_class, cost_usd FROM classified_cost
    UNION ALL BY NAME
    SELECT usage_month, team_id, active_gpu_count AS hours FROM usage_facts
    WHERE usage_month IS NOT NULL AND team_id IS NOT NULL AND product_id <> 'PRD-SHARED' AND active_gpu_count > 0
    UNION ALL BY NAME
    SELECT usage_month, team_id, sum(idle) OVER contract * used / nullif(sum(used) OVER contract, 0) - idle AS shift
    FROM contracts WINDOW contract AS (PARTITION BY contract_id, usage_month)
), teams AS (
    SELECT usage_month, team_id, coalesce(sum(hours), 0) AS hours, coalesce(sum(shift), 0) AS shift,
        sum(if(cost_class = 'direct', cost_usd, 0)) AS direct_usd,
        sum(if(cost_class LIKE 'shared%', cost_usd, 0)) AS own,
        sum(if(cost_class = 'unattributable', cost_usd, 0)) AS unattributable_usd
    FROM parts GROUP BY ALL
)
SELECT usage_month, team_id, direct_usd,
    coalesce(sum(own) OVER months * hours / nullif(sum(hours) OVER months, 0), own) AS shared_usd,
    if(abs(shift) < 0.0001, 0, shift) AS commitment_shift_usd, unattributable_usd,
    direct_usd + shared_usd + commitment_shift_usd + unattributable_usd AS total_usd
FROM teams WINDOW months AS (PARTITION BY usage_month)
