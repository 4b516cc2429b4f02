-- uses: pool_month_cost, usage_facts
WITH costed AS (
    SELECT *, coalesce(cost, 0) / count(*) OVER (PARTITION BY pool_id, usage_month) AS row_cost
    FROM usage_facts LEFT JOIN pool_month_cost USING (pool_id, usage_month) WHERE timestamp_utc IS NOT NULL
), months AS (
    SELECT usage_month, team_id, product_id, workload_type, volume_unit, sum(row_cost) AS cost_usd,
        sum(greatest(business_volume, 0))::BIGINT AS business_volume
    FROM costed GROUP BY ALL
)
SELECT m.*, m.cost_usd / nullif(m.business_volume, 0) AS cost_per_unit_usd,
    m.cost_usd / nullif(round(b.cost_usd, 9), 0) AS cost_ratio,
    m.business_volume / nullif(b.business_volume, 0) AS volume_ratio
FROM months m LEFT JOIN months b
    ON b.usage_month = strftime((m.usage_month || '-01')::DATE - 1, '%Y-%m')
    AND [m.team_id, m.product_id, m.workload_type, m.volume_unit]
        IS NOT DISTINCT FROM [b.team_id, b.product_id, b.workload_type, b.volume_unit]
