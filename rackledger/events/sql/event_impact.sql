-- uses: event_places
WITH phases AS (
    SELECT DISTINCT event_id, unnest(['before', 'during', if(ends IS NULL, 'during', 'after')]) AS phase
    FROM event_places
), seen AS (
    SELECT event_id, u.*, if(timestamp_utc < starts, 'before', if(timestamp_utc > ends, 'after', 'during')) AS phase
    FROM usage_facts u LEFT JOIN pool_facts USING (pool_id)
    JOIN event_places ON place IS NOT DISTINCT FROM [u.team_id, u.product_id, region]
    WHERE timestamp_utc BETWEEN starts - INTERVAL 7 DAY AND coalesce(ends + INTERVAL 7 DAY, timestamp_utc)
)
SELECT event_id, phase, count(timestamp_utc) AS usage_rows, avg(active_gpu_count) AS avg_active_gpu_count,
    avg(gpu_utilization_pct) AS avg_gpu_utilization_pct, avg(p95_latency_ms) AS avg_p95_latency_ms,
    avg(queue_time_seconds) AS avg_queue_time_seconds, avg(availability_pct) AS avg_availability_pct
FROM phases LEFT JOIN seen USING (event_id, phase) GROUP BY ALL
