-- uses: judged_usage, ledger_lines, event_places
WITH measured AS (
    SELECT pool_id, max(timestamp_utc) AS last_seen, bool_or(priority_tier = 'P0') AS critical,
        sum(greatest(allocated_gpu_count * (1 - coalesce(min_spare_capacity_pct, 0) / 100) - active_gpu_count, 0))
            AS surplus_gpu_hours
    FROM judged_usage WHERE timestamp_utc IS NOT NULL AND allocated_gpu_count + active_gpu_count IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT pool_id, surplus_gpu_hours,
        (SELECT coalesce(sum(net_cost_usd), 0) FROM ledger_lines l WHERE l.pool_id = measured.pool_id) AS billed_usd,
        surplus_gpu_hours * greatest(effective_hourly_rate_usd, 0) AS theoretical_usd,
        CASE
            WHEN failover_role IN ('WarmStandby', 'DR') THEN 'failover'
            WHEN critical THEN 'critical'
            WHEN EXISTS (
                FROM event_places
                WHERE event_type IN ('Launch', 'Campaign', 'Migration', 'Capacity')
                    AND place IS NOT DISTINCT FROM [team_id, product_id, region]
                    AND last_seen BETWEEN starts AND coalesce(ends, last_seen)
            ) THEN 'event'
            WHEN procurement_model = 'OnDemand' THEN 'achievable'
            ELSE 'committed'
        END AS verdict
    FROM measured JOIN pool_facts USING (pool_id)
)
SELECT *, if(verdict = 'achievable', theoretical_usd, 0) AS achievable_usd,
    if(verdict = 'committed', theoretical_usd, 0) AS committed_usd
FROM judged
