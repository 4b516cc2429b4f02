-- uses: feed_lines
SELECT line_id, delivery_id, status,
    f[1] AS usage_record_id, f[2] AS timestamp_utc, f[3] AS resource_pool_id, f[4] AS team_id, f[5] AS product_id,
    f[6] AS workload_type, f[7] AS allocated_gpu_count, f[8] AS active_gpu_count, f[9] AS gpu_utilization_pct,
    f[10] AS memory_utilization_pct, f[11] AS business_volume, f[12] AS volume_unit, f[13] AS p95_latency_ms,
    f[14] AS queue_time_seconds, f[15] AS availability_pct, f[16] AS telemetry_status
FROM feed_lines
