-- uses: pool_month_cost, usage_facts, pool_facts
WITH models AS (
    SELECT team_id, procurement_model, usage_month, strftime((usage_month || '-01')::DATE - 1, '%Y-%m') AS month_before,
        sum(cost) AS c, sum(h) AS h, sum(a) AS a
    FROM (
        SELECT pool_id, usage_month, sum(allocated_gpu_count) AS h, sum(active_gpu_count) AS a
        FROM usage_facts GROUP BY ALL HAVING h > 0 AND a > 0
    ) JOIN pool_month_cost USING (pool_id, usage_month) JOIN pool_facts USING (pool_id)
    GROUP BY ALL
), teams AS (
    SELECT team_id, usage_month, sum(c) AS c0, sum(h) AS h0, sum(a) AS a0 FROM models GROUP BY ALL
), paired AS (
    SELECT m.team_id, m.usage_month, c0, h0, a0, sum(m.c) AS c1, sum(m.h) AS h1, sum(m.a) AS a1,
        sum(m.h * coalesce(b.c / b.h, c0 / h0)) AS repriced
    FROM models m
    JOIN teams t ON t.team_id IS NOT DISTINCT FROM m.team_id AND t.usage_month = m.month_before
    LEFT JOIN models b ON b.team_id IS NOT DISTINCT FROM m.team_id AND b.usage_month = m.month_before
        AND b.procurement_model IS NOT DISTINCT FROM m.procurement_model
    GROUP BY ALL
), effects AS (
    SELECT *, (a1 - a0) * c0 / a0 AS demand_usd, (h1 - h0) * c0 / h0 - demand_usd AS efficiency_usd,
        repriced - h1 * c0 / h0 AS mix_usd, c1 - repriced AS rate_usd
    FROM paired
)
SELECT team_id, usage_month, c0 AS previous_cost_usd, c1 AS cost_usd,
    CASE WHEN abs(COLUMNS('.*_usd$')) < 0.0001 THEN 0 ELSE COLUMNS('.*_usd$') END AS "\0"
FROM effects
