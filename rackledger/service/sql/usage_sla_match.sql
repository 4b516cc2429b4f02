-- uses: judged_usage
SELECT usage_record_id, timestamp_utc, pool_id, coalesce(matching_rules, 0) AS matching_rules, sla_id, priority_tier,
    latency_breach, queue_breach
FROM judged_usage
