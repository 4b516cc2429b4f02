-- uses: billing_facts, pool_facts
SELECT pool_id, invoice_month, sum(b.billed_gpu_hours) AS billed_gpu_hours, sum(net_cost_usd) AS billed_usd,
    effective_hourly_rate_usd,
    sum(b.billed_gpu_hours * effective_hourly_rate_usd) FILTER (effective_hourly_rate_usd > 0) AS agreed_usd,
    billed_usd - agreed_usd AS excess_usd,
    CASE
        WHEN agreed_usd IS NULL THEN 'unknown'
        WHEN abs(excess_usd) <= abs(agreed_usd) / 100 THEN 'match'
        ELSE if(excess_usd > 0, 'overcharged', 'undercharged')
    END AS verdict
FROM billing_facts b LEFT JOIN pool_facts USING (pool_id)
WHERE charge_type IN ('Usage', 'Commitment') AND b.billed_gpu_hours IS NOT NULL AND net_cost_usd IS NOT NULL
GROUP BY pool_id, invoice_month, effective_hourly_rate_usd
