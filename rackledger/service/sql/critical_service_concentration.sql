-- uses: judged_usage
WITH critical AS (
    SELECT *, procurement_model IS NOT DISTINCT FROM 'OnDemand' AS on_demand,
        sum(allocated_gpu_count) OVER (PARTITION BY team_id, product_id, usage_month, region) AS region_hours
    FROM judged_usage WHERE priority_tier = 'P0' AND allocated_gpu_count > 0
)
SELECT team_id, product_id, usage_month, sum(allocated_gpu_count)::BIGINT AS gpu_hours,
    count(DISTINCT region) AS regions,
    max(region_hours) / gpu_hours AS top_region_share,
    sum(if(on_demand, allocated_gpu_count, 0)) / gpu_hours AS on_demand_share,
    regions = 1 AS single_region, bool_and(on_demand) AND count(DISTINCT cloud_provider) <= 1 AS single_on_demand_source
FROM critical GROUP BY team_id, product_id, usage_month
