-- uses: clean_usage, usage_incremental_merge
WITH sides AS (SELECT *, false AS merged FROM clean_usage UNION ALL SELECT *, true FROM usage_incremental_merge)
SELECT strftime(timestamp_utc, '%Y-%m') AS usage_month, team_id_normalized AS team_id,
    count(*) FILTER (NOT merged) AS rows_before, count(*) FILTER (merged) AS rows_after,
    coalesce(sum(active_gpu_count) FILTER (NOT merged), 0) AS active_hours_before,
    coalesce(sum(active_gpu_count) FILTER (merged), 0) AS active_hours_after,
    avg(gpu_utilization_pct) FILTER (NOT merged) AS utilization_before,
    avg(gpu_utilization_pct) FILTER (merged) AS utilization_after
FROM sides WHERE timestamp_utc IS NOT NULL GROUP BY ALL
