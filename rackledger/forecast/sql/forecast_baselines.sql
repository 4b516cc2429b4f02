-- uses: team_cost_series
WITH forecasts AS (
    SELECT team_id, horizon, strftime(max(month) + to_months(horizon), '%Y-%m') AS forecast_month,
        arg_max(y, x) AS naive, list_avg(arg_max(y, x, 3)) AS mean3,
        greatest(avg(y) + if(count(*) > 1, regr_slope(y, x), 0) * (max(x) + horizon - avg(x)), 0) AS trend
    FROM (SELECT *, unnest([3, 6]) AS horizon FROM team_cost_series) GROUP BY team_id, horizon
)
FROM forecasts UNPIVOT (forecast_usd FOR method IN (naive, mean3, trend))
