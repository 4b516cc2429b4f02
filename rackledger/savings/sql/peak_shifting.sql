-- uses: judged_usage
WITH hours AS (
    SELECT region, gpu_model, day, hour_start, sum(active_gpu_count) AS busy,
        sum(if(workload_type IN ('Batch', 'Training') AND interruptible_allowed, active_gpu_count, 0)) AS movable
    FROM judged_usage WHERE day IS NOT NULL AND inventory_rows > 0 AND active_gpu_count > 0 GROUP BY ALL
)
SELECT region, gpu_model, day, sum(busy) AS total_gpu_hours, sum(movable) AS movable_gpu_hours,
    max(busy) AS peak_before_gpus, greatest(max(busy - movable), sum(busy) / 24) AS peak_after_gpus
FROM hours GROUP BY ALL
