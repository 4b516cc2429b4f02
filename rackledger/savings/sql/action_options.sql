-- uses: pool_capacity_risk, savings_candidates, gpu_migration_options, latest_terms
WITH estimates AS (
    SELECT estimate_id, normal AS estimating_team, action, engineering_cost_usd, duration_days::INT AS days
    FROM action_costs LEFT JOIN planning_ids ON id = team_id
    WHERE engineering_cost_usd >= 0 AND isfinite(engineering_cost_usd) AND duration_days BETWEEN 0 AND 3650
), estimated AS (
    FROM running_pools JOIN estimates ON estimating_team IS NULL OR estimating_team = team_id
    QUALIFY row_number() OVER (PARTITION BY pool_id, action ORDER BY estimating_team IS NULL, estimate_id DESC) = 1
), shares AS (
    SELECT *, if(action IN ('cancel', 'expire'), needed_gpus, gpu_count) AS gpus_after,
        if(action = 'expire', greatest(today + days, term_end), today + days) AS ready_date,
        CASE
            WHEN verdict = 'achievable' AND action = 'trim' AND billed_usd > 0
                THEN least(achievable_usd / billed_usd, 1)
            WHEN verdict = 'achievable' AND action = 'migrate' THEN model_share
            WHEN verdict = 'committed' AND procurement_model IN ('Reserved', 'SavingsPlan') AND term_end IS NOT NULL
                AND (action = 'expire' OR action = 'cancel' AND fee_usd IS NOT NULL AND term_end > today + days)
                THEN (gpu_count - needed_gpus) / gpu_count
        END AS saved_share
    FROM estimated
    JOIN (SELECT pool_id, needed_gpus, daily_cost_usd FROM pool_capacity_risk WHERE scenario = 'base') USING (pool_id)
    JOIN savings_candidates USING (pool_id)
    LEFT JOIN latest_terms USING (contract_id)
    LEFT JOIN (
        SELECT pool_id, max(1 - target_unit_cost_usd / current_unit_cost_usd) AS model_share
        FROM gpu_migration_options GROUP BY pool_id
    ) USING (pool_id)
)
SELECT pool_id, action, saved_share, gpus_after, ready_date,
    saved_share * daily_cost_usd * greatest(today + 365 - ready_date, 0) AS savings_usd,
    engineering_cost_usd + if(action = 'cancel', fee_usd * (gpu_count - gpus_after), 0) AS implementation_cost_usd
FROM shares WHERE daily_cost_usd > 0 AND saved_share > 0
UNION ALL
SELECT pool_id, 'keep', 0, gpu_count, NULL, 0, 0 FROM running_pools
