-- uses: commitment_mix
WITH hours AS (
    SELECT region, hour_start, plan_cost, sum(price * greatest(demand - reserved_gpus, 0)) AS spend
    FROM rented_demand JOIN commitment_mix USING (region, gpu_model) GROUP BY ALL
), costs AS (
    SELECT region, cover AS covered_usd_per_hour,
        plan_cost * cover + sum(greatest(spend - cover, 0)) AS cost_with_plan_usd,
        sum(spend) AS cost_without_plan_usd
    FROM (SELECT region, unnest(range(max(spend)::BIGINT + 2)) AS cover FROM hours GROUP BY region)
    JOIN hours USING (region) GROUP BY region, cover, plan_cost
)
FROM costs
QUALIFY row_number() OVER (PARTITION BY region ORDER BY round(cost_with_plan_usd, 6), covered_usd_per_hour) = 1
