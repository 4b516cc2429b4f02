-- uses: usage_month_cost
SELECT pool_id, usage_month, sum(cost_usd) AS cost FROM usage_month_cost GROUP BY ALL
