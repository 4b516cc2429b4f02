-- uses: event_places
WITH hours AS (
    SELECT pool_id, hour_start, max(gpu_utilization_pct) AS utilization_pct
    FROM usage_facts WHERE gpu_utilization_pct BETWEEN 0 AND 100 GROUP BY ALL
), history AS (
    SELECT pool_id, hour_start + to_days(unnest(range(1, 15))::INT) AS hour_start, utilization_pct AS earlier FROM hours
), scored AS (
    SELECT pool_id, hour_start, utilization_pct, avg(earlier) AS expected_pct,
        (utilization_pct - expected_pct) / stddev_samp(earlier) AS z_score
    FROM hours JOIN history USING (pool_id, hour_start)
    GROUP BY pool_id, hour_start, utilization_pct HAVING count(*) >= 7 AND min(earlier) < max(earlier)
)
SELECT s.*,
    (SELECT count(*) FROM event_places
     WHERE place IS NOT DISTINCT
     FROM [team_id, product_id, region] AND hour_start BETWEEN starts AND ends) AS open_events
FROM scored s JOIN pool_facts USING (pool_id) WHERE round(abs(z_score), 6) > 4
