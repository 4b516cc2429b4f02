-- uses: rented_demand
WITH choices AS (
    SELECT region, gpu_model, unnest(range(max(demand)::BIGINT + 2)) AS reserved_gpus
    FROM rented_demand GROUP BY region, gpu_model
), costs AS (
    SELECT region, gpu_model, reserved_gpus, round(sum(greatest(demand - reserved_gpus, 0)), 6) AS on_demand_hours,
        price * (card_cost * reserved_gpus + sum(greatest(demand - reserved_gpus, 0))) AS best_cost_usd,
        price * sum(demand) AS all_on_demand_usd
    FROM choices JOIN rented_demand USING (region, gpu_model)
    GROUP BY region, gpu_model, reserved_gpus, price, card_cost
)
FROM costs
QUALIFY row_number() OVER (PARTITION BY region, gpu_model ORDER BY round(best_cost_usd, 6), reserved_gpus) = 1
