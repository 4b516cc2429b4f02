-- uses: team_cost_series
WITH trials AS (
    SELECT team_id, (target.x - origin.x)::INT AS horizon, target.y AS actual, origin.y AS naive,
        avg(known.y) FILTER (known.x > origin.x - 3) AS mean3,
        greatest(regr_intercept(known.y, known.x) + regr_slope(known.y, known.x) * target.x, 0) AS trend
    FROM team_cost_series origin JOIN team_cost_series target USING (team_id)
    JOIN team_cost_series known USING (team_id)
    WHERE origin.x >= 3 AND target.x - origin.x IN (1, 3, 6) AND known.x <= origin.x
    GROUP BY team_id, origin.x, origin.y, target.x, target.y
)
SELECT team_id, method, horizon, count(*) AS forecasts, avg(abs(forecast - actual)) AS mae_usd,
    sqrt(avg((forecast - actual) ^ 2)) AS rmse_usd,
    sum(abs(forecast - actual)) / nullif(round(sum(abs(actual)), 9), 0) AS wape
FROM trials UNPIVOT (forecast FOR method IN (naive, mean3, trend)) GROUP BY ALL
