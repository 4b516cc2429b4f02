-- uses: streamed_usage
WITH instants AS (
    SELECT pool_id, timestamp_utc, max(gpu_utilization_pct) AS peak,
        timestamp_utc > lag(timestamp_utc) OVER (PARTITION BY pool_id ORDER BY timestamp_utc) + INTERVAL 2 HOUR AS opens
    FROM streamed_usage WHERE pool_id IS NOT NULL AND gpu_utilization_pct BETWEEN 90 AND 100
    GROUP BY pool_id, timestamp_utc
)
SELECT pool_id, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end, count(*) AS readings,
    max(peak) AS peak_utilization_pct
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pool_id ORDER BY timestamp_utc) AS run FROM instants)
GROUP BY pool_id, run HAVING readings >= 3
