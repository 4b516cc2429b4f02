-- uses: product_months
SELECT *, direct_usd + allocated_usd AS total_usd FROM (
    SELECT usage_month, product_id, driver_hours, direct_usd,
        coalesce(shared * driver_hours / nullif(sum(driver_hours) OVER (PARTITION BY usage_month), 0), 0)
            AS allocated_usd
    FROM product_months
)
UNION ALL
SELECT usage_month, NULL, 0, 0, 0,
    coalesce(sum(cost_usd) FILTER (cost_class = 'unattributable' OR cost_class LIKE 'shared%' AND carried IS NULL), 0)
FROM classified_cost
LEFT JOIN (SELECT DISTINCT usage_month, true AS carried FROM product_months WHERE driver_hours > 0) USING (usage_month)
GROUP BY usage_month
