-- uses: usage_months, hourly_demand
WITH observed AS (
    SELECT measure, product_id AS group_1, volume_unit AS group_2, date_trunc('month', day) AS month,
        sum(greatest(amount, 0) / day(last_day(day))) AS y
    FROM (
        SELECT *, unnest(['volume', 'gpu_hours']) AS measure, unnest([business_volume, active_gpu_count]) AS amount
        FROM usage_facts WHERE day IS NOT NULL
    )
    GROUP BY ALL
    UNION ALL
    SELECT 'peak_gpus', team_id, region, date_trunc('month', hour_start), max(demand)
    FROM (SELECT team_id, region, hour_start, sum(demand) AS demand FROM hourly_demand GROUP BY ALL) GROUP BY ALL
    UNION ALL
    SELECT DISTINCT 'peak_gpus', team_id, region, NULL, NULL FROM pool_facts
), series AS (
    SELECT measure, group_1, group_2, month, list_position((FROM usage_months), month) AS x, coalesce(y, 0) AS y
    FROM (
        SELECT *, unnest((FROM usage_months)) AS month
        FROM (SELECT DISTINCT measure, group_1, group_2 FROM observed WHERE group_1 || group_2 IS NOT NULL)
    ) LEFT JOIN observed USING (measure, group_1, group_2, month)
), fits AS (
    SELECT *, avg(y) OVER known AS mean, if(x > 1, regr_slope(y, x) OVER known, 0) AS slope, list(y) OVER known AS past,
        list(y) OVER (known ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS whole
    FROM series WINDOW known AS (PARTITION BY measure, group_1, group_2 ORDER BY x)
), predictions AS (
    SELECT *, month + to_months(horizon) AS target, if(measure = 'peak_gpus', 1, day(last_day(target))) AS days,
        greatest(mean + slope * (horizon + (x - 1) / 2), 0) * days AS trend, whole[x + horizon] * days AS actual
    FROM (SELECT *, unnest(range(1, 7))::INT AS horizon FROM fits)
), errors AS (
    SELECT measure, group_1, group_2, horizon, count(actual) AS origins, avg(abs(trend - actual)) AS trend_error,
        avg(abs(y * days - actual)) AS naive_error
    FROM predictions WHERE x >= 3 GROUP BY ALL
), cards AS (
    SELECT measure, group_1, group_2, horizon,
        sum(serving) AS installed, sum(if(procurement_model IN ('Reserved', 'SavingsPlan'), serving, 0)) AS committed
    FROM (
        SELECT *, if(target BETWEEN start_date AND coalesce(end_date, target), greatest(gpu_count, 0), 0) AS serving
        FROM predictions JOIN pool_facts ON team_id = group_1 AND region = group_2
        WHERE measure = 'peak_gpus' AND x = len(whole)
    )
    GROUP BY ALL
), cases AS (
    SELECT *, unnest(['low', 'base', 'high']) AS scenario, unnest([0.97, 1, 1.03]) ^ horizon AS scale,
        1.96 * days * sqrt(
            list_sum([(past[i] - mean - slope * (i - (x + 1) / 2)) ^ 2 FOR i IN range(1, x + 1)]) / greatest(x - 2, 1)
            * (1 + 1 / x + if(x > 1, 12 * (horizon + (x - 1) / 2) ^ 2 / (x ^ 3 - x), 0))
        ) AS margin
    FROM predictions WHERE x = len(whole)
)
SELECT measure, group_1, group_2, scenario, horizon, strftime(target, '%Y-%m') AS forecast_month,
    trend * scale AS forecast, greatest(trend - margin, 0) * scale AS lower_bound,
    (trend + margin) * scale AS upper_bound,
    if(measure = 'peak_gpus', greatest(forecast - installed, 0), NULL) AS shortfall_gpus,
    if(measure = 'peak_gpus', greatest(committed - forecast, 0), NULL) AS idle_committed_gpus,
    coalesce(origins, 0) AS origins, if(trend_error < 0.0001, 0, trend_error) AS trend_mae,
    if(naive_error < 0.0001, 0, naive_error) AS naive_mae
FROM cases
LEFT JOIN errors USING (measure, group_1, group_2, horizon)
LEFT JOIN cards USING (measure, group_1, group_2, horizon)
