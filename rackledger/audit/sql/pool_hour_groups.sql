-- uses: audited_usage
SELECT timestamp_utc, pool, count(*) AS row_count, count(DISTINCT usage_record_id) AS ids,
    min(usage_record_id) AS least_id,
    count(DISTINCT [team, product, workload_type, allocated_gpu_count, active_gpu_count, gpu_utilization_pct,
        memory_utilization_pct, business_volume, volume_unit, p95_latency_ms, queue_time_seconds, availability_pct,
        telemetry_status]) AS payloads,
    list_sort(list_distinct(list(telemetry_status))) AS statuses
FROM audited_usage GROUP BY ALL HAVING count(*) > 1
