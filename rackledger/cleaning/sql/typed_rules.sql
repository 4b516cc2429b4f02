-- uses: raw_rules, cell_readings
SELECT r.sla_id, r.workload_type, r.region, r.priority_tier,
    (SELECT as_id FROM cell_readings WHERE cell = r.team_id) AS team_id,
    (SELECT as_id FROM cell_readings WHERE cell = r.product_id) AS product_id,
    (SELECT as_date FROM cell_readings WHERE cell = r.effective_from) AS effective_from,
    (SELECT as_date FROM cell_readings WHERE cell = r.effective_to) AS effective_to,
    (SELECT as_number FROM cell_readings WHERE cell = r.availability_target_pct) AS availability_target_pct,
    (SELECT as_integer FROM cell_readings WHERE cell = r.p95_latency_target_ms) AS p95_latency_target_ms,
    (SELECT as_integer FROM cell_readings WHERE cell = r.max_queue_time_seconds) AS max_queue_time_seconds,
    (SELECT as_number FROM cell_readings WHERE cell = r.min_spare_capacity_pct) AS min_spare_capacity_pct,
    (SELECT as_boolean FROM cell_readings WHERE cell = r.interruptible_allowed) AS interruptible_allowed
FROM raw_rules r
