-- uses: classified_cost
SELECT *, 100 * cost_usd / nullif(round(sum(cost_usd) OVER (PARTITION BY usage_month), 9), 0) AS month_share_pct
FROM (SELECT usage_month, team_id, cost_class, sum(cost_usd) AS cost_usd FROM classified_cost GROUP BY ALL)
