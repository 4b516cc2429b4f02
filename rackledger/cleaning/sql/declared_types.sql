WITH source_columns AS (
    SELECT table_name, column_name, ordinal_position AS position
    FROM information_schema.columns
    WHERE table_name IN ('resource_usage', 'cloud_billing', 'resource_inventory', 'team_sla', 'business_events')
)
SELECT *,
    CASE
        WHEN column_name IN ('allocated_gpu_count', 'business_volume', 'gpu_count', 'p95_latency_target_ms',
            'max_queue_time_seconds', 'rto_minutes') THEN 'integer'
        WHEN regexp_matches(column_name, '_(count|pct|ms|seconds|hours|usd)$') THEN 'number'
        WHEN regexp_matches(column_name, '_(date|from|to)$') THEN 'date'
        WHEN regexp_matches(column_name, '_(utc|at)$') THEN 'instant'
        WHEN column_name = 'interruptible_allowed' THEN 'boolean'
        ELSE 'text'
    END AS declared_type
FROM source_columns
