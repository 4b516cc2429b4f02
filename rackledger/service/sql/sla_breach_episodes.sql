-- uses: judged_usage
WITH breached AS (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY pool_id ORDER BY hour_start)) AS run
    FROM judged_usage WHERE latency_breach OR queue_breach
)
SELECT pool_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(DISTINCT hour_start) AS hours,
    max(p95_latency_ms) FILTER (latency_breach) AS max_latency_ms,
    max(queue_time_seconds) FILTER (queue_breach) AS max_queue_seconds
FROM breached GROUP BY pool_id, run
