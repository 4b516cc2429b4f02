-- uses: usage_months, hourly_demand
WITH grid AS (
    SELECT *, unnest((FROM usage_months)) AS month
    FROM (SELECT DISTINCT team_id, region FROM pool_facts WHERE team_id IS NOT NULL AND region IS NOT NULL)
), hours AS (
    SELECT team_id, region, date_trunc('month', hour_start) AS month, hour_start, sum(demand) AS demand
    FROM hourly_demand GROUP BY ALL
), peaks AS (
    SELECT team_id, region, month, year(month) * 12 + month(month) AS x, coalesce(max(demand), 0) AS y
    FROM grid LEFT JOIN hours USING (team_id, region, month) GROUP BY ALL
), projected AS (
    SELECT team_id, region, horizon, max(month) + to_months(horizon) AS target,
        greatest(avg(y) + if(count(*) > 1, regr_slope(y, x), 0) * (max(x) + horizon - avg(x)), 0) AS forecast_peak_gpus
    FROM (SELECT *, unnest([3, 6]) AS horizon FROM peaks) GROUP BY team_id, region, horizon
), serving AS (
    SELECT *, if(target BETWEEN start_date AND coalesce(end_date, target), greatest(gpu_count, 0), 0) AS cards
    FROM projected JOIN pool_facts USING (team_id, region)
)
SELECT team_id, region, horizon, strftime(target, '%Y-%m') AS forecast_month, forecast_peak_gpus,
    sum(cards)::BIGINT AS installed_gpus,
    sum(if(procurement_model IN ('Reserved', 'SavingsPlan'), cards, 0))::BIGINT AS committed_gpus,
    greatest(forecast_peak_gpus - installed_gpus, 0) AS shortfall_gpus,
    greatest(committed_gpus - forecast_peak_gpus, 0) AS idle_committed_gpus
FROM serving GROUP BY team_id, region, horizon, target, forecast_peak_gpus
