-- uses: usage_facts
WITH RECURSIVE starts AS (
    SELECT team_id, min(day) AS first_day, (SELECT max(day) FROM usage_facts) - first_day + 1 AS n
    FROM usage_facts WHERE team_id IS NOT NULL GROUP BY team_id HAVING n >= 14
), days AS MATERIALIZED (
    SELECT g.team_id, t, sum(greatest(active_gpu_count, 0)) AS y
    FROM (SELECT *, unnest(range(n))::INT AS t FROM starts) g
    LEFT JOIN usage_facts u ON u.team_id = g.team_id AND day = first_day + t GROUP BY ALL
), states(team_id, alpha, t, level, terms, squares) AS (
    SELECT team_id, unnest([0.1, 0.3, 0.5, 0.7, 0.9])::DOUBLE, 7, mean, [y - mean FOR y IN week], 0::DOUBLE
    FROM (SELECT team_id, avg(y) AS mean, list(y ORDER BY t) AS week FROM days WHERE t < 7 GROUP BY ALL)
    UNION ALL
    SELECT team_id, alpha, t + 1, level + alpha * error,
        [terms[i + 1] + if(i = t % 7, 0.1 * error, 0) FOR i IN range(7)],
        squares + error * error
    FROM (SELECT *, y - level - terms[t % 7 + 1] AS error FROM states JOIN days USING (team_id, t))
), best AS (
    SELECT *, sqrt(squares / (n - 7)) AS rmse FROM states JOIN starts USING (team_id) WHERE t = n
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY round(rmse, 6), alpha) = 1
)
SELECT team_id, first_day + ahead AS day, alpha, rmse,
    if(level + terms[ahead % 7 + 1] < 0.001, 0, level + terms[ahead % 7 + 1]) AS forecast_gpu_hours
FROM (SELECT *, unnest(range(n, n + 28))::INT AS ahead FROM best)
