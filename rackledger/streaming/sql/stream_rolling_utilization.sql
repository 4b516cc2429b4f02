-- uses: streamed_usage
SELECT window_start, team_id, count(*) AS usage_rows, sum(active_gpu_count) AS active_gpu_hours,
    avg(gpu_utilization_pct) AS avg_utilization_pct
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp_utc) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM streamed_usage WHERE NOT revision
)
GROUP BY ALL
