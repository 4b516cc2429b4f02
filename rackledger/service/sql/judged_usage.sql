-- uses: usage_facts, rule_by_day
SELECT *, p95_latency_ms > p95_latency_target_ms AS latency_breach,
    queue_time_seconds > max_queue_time_seconds AS queue_breach
FROM usage_facts
LEFT JOIN rule_by_day USING (pool_id, team_id, product_id, workload_type, day)
LEFT JOIN (
    SELECT pool_id, region, gpu_model, gpu_count, cloud_provider, procurement_model, inventory_rows FROM pool_facts
) USING (pool_id)
