-- uses: pool_service_days
WITH expected AS (
    SELECT pool_id, day + to_hours(unnest(range(24))) AS hour_start FROM pool_service_days
), missing AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY pool_id ORDER BY hour_start)) AS run
    FROM expected ANTI JOIN usage_facts USING (pool_id, hour_start)
)
SELECT pool_id, min(hour_start) AS gap_start, max(hour_start) AS gap_end, count(*) AS missing_hours
FROM missing GROUP BY pool_id, run
