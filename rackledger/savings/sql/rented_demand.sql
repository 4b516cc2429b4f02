-- uses: hourly_demand
-- Hourly demand per region and model, with the price, and the cost in hours of holding a card or a dollar throughout.
WITH factors AS (
    SELECT procurement_model, sum(effective_hourly_rate_usd) / sum(hourly_list_price_usd) AS factor
    FROM pool_facts WHERE effective_hourly_rate_usd > 0 AND hourly_list_price_usd > 0 GROUP BY ALL
), span AS (
    SELECT coalesce(datediff('hour', min(hour_start), max(hour_start)) + 1, 0) FROM usage_facts
), prices AS (
    SELECT region, gpu_model, avg(hourly_list_price_usd) AS price FROM pool_facts
    WHERE procurement_model IS DISTINCT FROM 'Owned' AND region || gpu_model IS NOT NULL AND hourly_list_price_usd > 0
    GROUP BY ALL
)
SELECT region, gpu_model, price, hour_start, coalesce(sum(demand), 0) AS demand,
    (FROM span) * coalesce((SELECT factor FROM factors WHERE procurement_model = 'Reserved'), 1) AS card_cost,
    (FROM span) * coalesce((SELECT factor FROM factors WHERE procurement_model = 'SavingsPlan'), 1) AS plan_cost
FROM prices LEFT JOIN (FROM hourly_demand WHERE procurement_model IS DISTINCT FROM 'Owned') USING (region, gpu_model)
GROUP BY region, gpu_model, price, hour_start
