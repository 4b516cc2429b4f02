-- uses: usage_month_cost, procurement_coverage, judged_usage, spare_capacity_check
WITH costs AS (
    SELECT usage_month, (usage_month || '-01')::DATE AS month, sum(cost_usd) AS cost_usd
    FROM usage_month_cost WHERE usage_month IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT usage_month, cost_usd,
        (SELECT b.cost_usd FROM costs b WHERE datediff('month', b.month, c.month) = 1) AS previous_cost_usd,
        (SELECT if(count(*) = 3, avg(b.cost_usd), NULL) FROM costs b
         WHERE datediff('month', b.month, c.month) BETWEEN 1 AND 3) AS forecast_usd
    FROM costs c
)
SELECT *, 100 * (cost_usd / nullif(forecast_usd, 0) - 1) AS forecast_variance_pct,
    (SELECT coalesce(sum(unused_usd), 0) FROM procurement_coverage WHERE usage_month = c.usage_month)
        AS unused_commitment_usd,
    (SELECT weighted_avg(gpu_utilization_pct, allocated_gpu_count) FROM usage_facts
     WHERE usage_month = c.usage_month AND allocated_gpu_count > 0 AND gpu_utilization_pct IS NOT NULL)
        AS weighted_utilization_pct,
    (SELECT avg(if(latency_breach OR queue_breach, 1, 0)) FROM judged_usage
     WHERE usage_month = c.usage_month AND coalesce(latency_breach, queue_breach) IS NOT NULL) AS sla_breach_share,
    (SELECT sum(short_rows) / sum(checked_rows) FROM spare_capacity_check WHERE usage_month = c.usage_month)
        AS spare_short_share
FROM compared c
