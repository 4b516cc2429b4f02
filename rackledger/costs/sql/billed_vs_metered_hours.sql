-- uses: line_days, usage_facts
WITH hours AS (
    SELECT pool_id, day, hour_start, max(allocated_gpu_count) AS cards FROM usage_facts GROUP BY ALL
)
SELECT billing_line_id, pool_id, billed_gpu_hours, coalesce(sum(cards), 0)::BIGINT AS metered_gpu_hours,
    count(cards) AS reported_hours, 24 * period_days AS period_hours,
    CASE
        WHEN billed_gpu_hours IS NULL THEN 'unknown'
        WHEN reported_hours < period_hours THEN 'incomplete'
        WHEN billed_gpu_hours > metered_gpu_hours + 0.5 THEN 'overbilled'
        WHEN billed_gpu_hours < metered_gpu_hours - 0.5 THEN 'underbilled'
        ELSE 'match'
    END AS verdict
FROM line_days LEFT JOIN hours USING (pool_id, day)
WHERE charge_type IN ('Usage', 'Commitment') AND pool_id IS NOT NULL AND period_days IS NOT NULL
GROUP BY line, billing_line_id, pool_id, billed_gpu_hours, period_days
