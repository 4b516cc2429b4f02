-- uses: raw_usage, feed_parse, cell_readings
-- The usage table and the well-formed delivered lines, typed alike.
SELECT u.* REPLACE (
        (SELECT as_instant FROM cell_readings WHERE cell = u.timestamp_utc) AS timestamp_utc,
        (SELECT as_integer FROM cell_readings WHERE cell = u.allocated_gpu_count) AS allocated_gpu_count,
        (SELECT as_number FROM cell_readings WHERE cell = u.active_gpu_count) AS active_gpu_count,
        (SELECT as_number FROM cell_readings WHERE cell = u.gpu_utilization_pct) AS gpu_utilization_pct,
        (SELECT as_number FROM cell_readings WHERE cell = u.memory_utilization_pct) AS memory_utilization_pct,
        (SELECT as_integer FROM cell_readings WHERE cell = u.business_volume) AS business_volume,
        (SELECT as_number FROM cell_readings WHERE cell = u.p95_latency_ms) AS p95_latency_ms,
        (SELECT as_number FROM cell_readings WHERE cell = u.queue_time_seconds) AS queue_time_seconds,
        (SELECT as_number FROM cell_readings WHERE cell = u.availability_pct) AS availability_pct
    ),
    (SELECT as_id FROM cell_readings WHERE cell = u.usage_record_id) AS usage_record_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = u.resource_pool_id) AS resource_pool_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = u.team_id) AS team_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = u.product_id) AS product_id_normalized
FROM (
    SELECT *, false AS delivered FROM raw_usage
    UNION ALL SELECT * EXCLUDE (line_id, delivery_id, status), true FROM feed_parse WHERE status = 'ok'
) u
