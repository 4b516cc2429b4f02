-- uses: commitment_mix, pool_service_days
WITH held AS (
    SELECT region, gpu_model, sum(greatest(gpu_count, 0))::BIGINT AS cards FROM pool_service_days
    WHERE day = (SELECT max(day) FROM usage_facts) AND procurement_model IN ('Reserved', 'SavingsPlan') GROUP BY ALL
), cases AS (
    SELECT *, coalesce(cards, 0) AS current_gpus, unnest(['low', 'base', 'high']) AS scenario,
        demand * unnest([0.8, 1, 1.3]) AS need
    FROM rented_demand JOIN commitment_mix USING (region, gpu_model) LEFT JOIN held USING (region, gpu_model)
)
SELECT region, gpu_model, scenario, current_gpus, reserved_gpus AS proposed_gpus, max(need) AS peak_gpus,
    price * (card_cost * current_gpus + sum(greatest(need - current_gpus, 0))) AS cost_before_usd,
    price * (card_cost * reserved_gpus + sum(greatest(need - reserved_gpus, 0))) AS cost_after_usd,
    cost_before_usd - cost_after_usd >= 0.01 AS still_saves
FROM cases GROUP BY region, gpu_model, scenario, current_gpus, reserved_gpus, price, card_cost
