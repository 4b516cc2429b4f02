-- uses: rented_demand, running_pools, latest_terms
WITH clock AS (
    SELECT generate_series(
            greatest(min(hour_start), date_trunc('month', max(hour_start))), max(hour_start), INTERVAL 1 HOUR
        ) AS hours,
        datediff('hour', min(hour_start), max(hour_start)) + 1 AS all_hours
    FROM usage_facts
), hours AS (
    SELECT region, gpu_model, price, rate, hour_start, coalesce(demand, 0) AS demand,
        unnest(range(1, 7))::INT AS horizon
    FROM (
        SELECT *, unnest((SELECT hours FROM clock)) AS hour_start, card_cost / (SELECT all_hours FROM clock) AS rate
        FROM (SELECT DISTINCT region, gpu_model, price, card_cost FROM rented_demand)
    )
    LEFT JOIN (SELECT region, gpu_model, hour_start, demand FROM rented_demand) USING (region, gpu_model, hour_start)
), months AS (
    SELECT region, gpu_model, horizon, month, peak, coalesce(sum(gpu_count), 0)::BIGINT AS committed,
        coalesce(sum(gpu_count) FILTER (coalesce(term_end >= month, true)), 0)::BIGINT AS locked
    FROM (
        SELECT region, gpu_model, horizon, date_trunc('month', hour_start) + to_months(horizon) AS month,
            max(demand) AS peak
        FROM hours GROUP BY ALL
    )
    LEFT JOIN (FROM running_pools WHERE procurement_model IN ('Reserved', 'SavingsPlan')) USING (region, gpu_model)
    LEFT JOIN latest_terms USING (contract_id)
    GROUP BY ALL
), resized AS (
    SELECT region, gpu_model, horizon, month, committed, locked, cards
    FROM (SELECT *, unnest(range(locked, greatest(locked, peak::BIGINT) + 2)) AS cards FROM months)
    JOIN hours USING (region, gpu_model, horizon)
    GROUP BY region, gpu_model, horizon, month, committed, locked, cards
    QUALIFY 1 = row_number() OVER (
        PARTITION BY region, gpu_model, horizon
        ORDER BY round(sum(rate * cards + greatest(demand - cards, 0)), 6), cards
    )
), choices AS (
    SELECT *, unnest(['low', 'base', 'high']) AS scenario, unnest([0.97, 1, 1.03]) ^ horizon AS scale
    FROM (
        SELECT *, unnest(['renew', 'lapse', 'resize']) AS strategy, unnest([committed, locked, cards]) AS held_gpus,
            24 * day(last_day(month)) AS length
        FROM resized
    )
)
SELECT region, gpu_model, scenario, strategy, horizon, strftime(month, '%Y-%m') AS forecast_month, held_gpus,
    avg(length * greatest(demand * scale - held_gpus, 0)) AS on_demand_hours,
    avg(length * greatest(held_gpus - demand * scale, 0)) AS idle_gpu_hours,
    avg(length * price * (rate * held_gpus + greatest(demand * scale - held_gpus, 0))) AS cost_usd
FROM choices JOIN hours USING (region, gpu_model, horizon)
GROUP BY ALL
