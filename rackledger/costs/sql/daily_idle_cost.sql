-- uses: line_days, usage_facts, pool_facts
WITH costs AS (
    SELECT pool_id, day, sum(net_cost_usd * part) AS cost_usd FROM line_days
    WHERE charge_type <> 'UnusedCommitment' AND net_cost_usd IS NOT NULL AND pool_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT pool_id, day, cost_usd, count(active_gpu_count) AS measured_rows,
    if(measured_rows > 0 AND gpu_count > 0, least(greatest(avg(active_gpu_count) / gpu_count, 0), 1), NULL)
        AS busy_share,
    cost_usd * (1 - busy_share) AS idle_cost_usd
FROM costs LEFT JOIN usage_facts USING (pool_id, day) LEFT JOIN pool_facts USING (pool_id)
GROUP BY pool_id, day, cost_usd, gpu_count
