-- uses: running_pools, typed_rules, hourly_demand, daily_idle_cost
WITH ruled AS (
    SELECT p.*, priority_tier,
        if(min_spare_capacity_pct >= 0 AND min_spare_capacity_pct < 100, min_spare_capacity_pct, 0) AS spare_pct,
        (SELECT max(demand) FROM hourly_demand d WHERE d.pool_id = p.pool_id) AS peak,
        (SELECT avg(cost_usd) FROM daily_idle_cost c WHERE c.pool_id = p.pool_id) AS daily_cost_usd
    FROM running_pools p
    LEFT JOIN typed_rules r
        ON r.team_id = p.team_id AND r.product_id = p.product_id AND r.workload_type = p.workload_type
        AND r.region = p.region AND today BETWEEN effective_from AND coalesce(effective_to, today)
    QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY effective_from DESC, sla_id) = 1
)
SELECT pool_id, scenario, team_id, gpu_count, priority_tier, spare_pct, round(peak * factor, 6) AS peak_gpus,
    if(peak IS NULL, NULL, greatest(ceil(round(peak_gpus / (1 - spare_pct / 100), 6)), 1))::BIGINT AS needed_gpus,
    CASE
        WHEN peak IS NULL THEN 'unknown'
        WHEN peak_gpus > gpu_count THEN 'overloaded'
        WHEN needed_gpus > gpu_count THEN 'thin'
        ELSE 'none'
    END AS capacity_risk,
    daily_cost_usd
FROM (SELECT *, unnest(['low', 'base', 'high']) AS scenario, unnest([0.8, 1, 1.3]) AS factor FROM ruled)
