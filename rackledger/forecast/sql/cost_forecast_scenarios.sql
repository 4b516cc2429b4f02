-- uses: team_cost_series
WITH lines AS (
    SELECT team_id, max(month) AS last_month, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, regr_sxx(y, x) AS sxx,
        if(n > 1, regr_slope(y, x), 0) AS slope
    FROM team_cost_series GROUP BY team_id
), fits AS (
    SELECT lines.*, sum((y - mean_y - slope * (x - mean_x)) ^ 2 / greatest(n - 2, 1)) AS variance
    FROM lines JOIN team_cost_series USING (team_id) GROUP BY ALL
), cases AS (
    SELECT *, unnest(['low', 'base', 'high']) AS scenario, unnest([0.97, 1, 1.03]) ^ horizon AS scale
    FROM (SELECT *, unnest(range(1, 7))::INT AS horizon FROM fits)
), forecasts AS (
    SELECT *, greatest(mean_y + slope * (n + horizon - mean_x), 0) * scale AS forecast_usd,
        1.96 * scale * sqrt(variance * (1 + 1 / n + if(n > 1, (n + horizon - mean_x) ^ 2 / sxx, 0))) AS margin
    FROM cases
)
SELECT team_id, scenario, horizon, strftime(last_month + to_months(horizon), '%Y-%m') AS forecast_month, forecast_usd,
    greatest(forecast_usd - margin, 0) AS lower_usd, forecast_usd + margin AS upper_usd
FROM forecasts
