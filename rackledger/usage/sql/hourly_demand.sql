-- uses: usage_facts, pool_facts
FROM (
    SELECT pool_id, hour_start, greatest(max(active_gpu_count), 0) AS demand
    FROM usage_facts WHERE hour_start IS NOT NULL AND active_gpu_count IS NOT NULL GROUP BY ALL
) JOIN pool_facts USING (pool_id)
