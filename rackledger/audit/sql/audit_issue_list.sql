-- uses: audited_usage, audited_billing, pool_hour_groups, events_missing_scope
SELECT 'repeated_record_id' AS issue, 'major' AS grade, count(*) AS affected_rows, min(usage_record_id) AS example_id
FROM (FROM raw_usage QUALIFY count(*) OVER (PARTITION BY usage_record_id) > 1)
UNION ALL SELECT 'competing_records', 'major', coalesce(sum(row_count), 0)::BIGINT, min(least_id)
FROM pool_hour_groups WHERE ids > 1
UNION ALL SELECT 'nonstandard_id', 'major', count(*), min(id) FROM (
    SELECT usage_record_id AS id FROM audited_usage WHERE pool <> resource_pool_id OR team <> team_id
    UNION ALL SELECT billing_line_id FROM audited_billing WHERE pool <> resource_pool_id OR team <> team_id
)
UNION ALL SELECT 'incomplete_telemetry', 'noise', count(*), min(usage_record_id) FROM usage_blanks
WHERE telemetry_status = 'partial' AND (no_gpu_utilization_pct OR no_memory_utilization_pct)
    OR telemetry_status = 'late' AND no_availability_pct
UNION ALL SELECT 'event_scope', 'noise', count(*), min(event_id) FROM events_missing_scope
UNION ALL SELECT 'inapplicable_metric', 'structural', count(*), min(usage_record_id) FROM usage_blanks
WHERE workload_type = 'Inference' AND no_queue_time_seconds
    OR workload_type IN ('Batch', 'Training') AND no_p95_latency_ms
UNION ALL SELECT 'non_usage_charge', 'structural', count(*), min(billing_line_id) FROM billing_blanks
WHERE charge_type IN ('Support', 'Credit', 'Adjustment') AND no_billed_gpu_hours
UNION ALL SELECT 'no_contract', 'structural', count(*), min(billing_line_id) FROM billing_blanks
WHERE procurement_model IN ('OnDemand', 'Owned') AND no_contract_id
UNION ALL SELECT 'missing_team', 'repairable', count(*), min(billing_line_id) FROM billing_blanks WHERE no_team_id
UNION ALL SELECT 'local_month', 'method', count(*), min(usage_record_id) FROM audited_usage
WHERE month(instant + INTERVAL 8 HOUR) <> month(instant)
