-- uses: usage_month_cost
WITH costs AS (
    SELECT team_id, (usage_month || '-01')::DATE AS month, cost_usd FROM usage_month_cost WHERE usage_month IS NOT NULL
), grid AS (
    SELECT team_id, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM costs))::DATE AS month
    FROM (SELECT DISTINCT team_id FROM costs WHERE team_id IS NOT NULL)
)
SELECT team_id, month, row_number() OVER (PARTITION BY team_id ORDER BY month) AS x, coalesce(sum(cost_usd), 0) AS y
FROM grid LEFT JOIN costs USING (team_id, month) GROUP BY team_id, month
