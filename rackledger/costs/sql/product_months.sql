-- uses: classified_cost, usage_facts
WITH parts AS (
    SELECT usage_month, product_id, cost_usd FROM classified_cost WHERE cost_class = 'direct'
    UNION ALL BY NAME
    SELECT usage_month, product_id, active_gpu_count, allocated_gpu_count
    FROM usage_facts WHERE usage_month IS NOT NULL AND product_id <> 'PRD-SHARED'
)
SELECT usage_month, product_id, coalesce(sum(cost_usd), 0) AS direct_usd,
    sum(greatest(active_gpu_count, 0)) AS driver_hours, sum(greatest(allocated_gpu_count, 0)) AS allocated_hours,
    (SELECT coalesce(sum(c.cost_usd), 0) FROM classified_cost c
     WHERE cost_class LIKE 'shared%' AND c.usage_month IS NOT DISTINCT FROM parts.usage_month) AS shared
FROM parts GROUP BY usage_month, product_id HAVING count(cost_usd) > 0 OR driver_hours > 0
