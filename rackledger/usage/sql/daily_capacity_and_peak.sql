-- uses: hourly_demand, pool_service_days
WITH parts AS (
    SELECT day, region, gpu_model, pool_id, gpu_count FROM pool_service_days
    UNION ALL BY NAME
    SELECT hour_start::DATE AS day, region, gpu_model, hour(hour_start)::INT AS hour, round(sum(demand), 6) AS gpus
    FROM hourly_demand GROUP BY ALL
)
SELECT day, region, gpu_model, count(pool_id) AS pools_in_service,
    sum(greatest(gpu_count, 0))::BIGINT AS installed_gpus,
    max(gpus) AS peak_active_gpus, first(hour ORDER BY gpus DESC NULLS LAST, hour) AS peak_hour
FROM parts GROUP BY ALL
