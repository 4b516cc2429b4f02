-- uses: streamed_usage, rule_by_day
WITH checks AS (
    SELECT pool_id, date_trunc('hour', timestamp_utc) AS hour_start, unnest(['latency', 'queue']) AS metric,
        unnest([p95_latency_ms, queue_time_seconds]) AS worst_value, sla_id,
        unnest([p95_latency_target_ms, max_queue_time_seconds]) AS target
    FROM streamed_usage JOIN rule_by_day USING (pool_id, team_id, product_id, workload_type, day)
)
FROM checks WHERE worst_value > target
QUALIFY row_number() OVER (PARTITION BY pool_id, hour_start, metric ORDER BY worst_value DESC, sla_id) = 1
