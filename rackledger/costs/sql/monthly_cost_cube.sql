-- uses: usage_month_cost, usage_facts, pool_facts
WITH facts AS (
    SELECT usage_month, team_id, pool_id, cost_usd FROM usage_month_cost
    UNION ALL BY NAME SELECT usage_month, team_id, pool_id, allocated_gpu_count, active_gpu_count FROM usage_facts
)
SELECT usage_month,
    CASE grouping(f.team_id, product_id, region, gpu_model, workload_type)
        WHEN 0 THEN 'detail' WHEN 15 THEN 'team' WHEN 23 THEN 'product' WHEN 27 THEN 'region'
        WHEN 29 THEN 'gpu_model' WHEN 30 THEN 'workload' ELSE 'total'
    END AS level,
    f.team_id, product_id, region, gpu_model, workload_type, coalesce(sum(cost_usd), 0) AS cost_usd,
    coalesce(sum(allocated_gpu_count), 0)::BIGINT AS allocated_gpu_hours,
    coalesce(sum(active_gpu_count), 0) AS active_gpu_hours
FROM facts f LEFT JOIN pool_facts USING (pool_id)
GROUP BY usage_month, GROUPING SETS (
    (), f.team_id, product_id, region, gpu_model, workload_type,
    (f.team_id, product_id, region, gpu_model, workload_type)
)
