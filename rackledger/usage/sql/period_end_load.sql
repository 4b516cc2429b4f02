-- uses: hourly_demand
WITH hours AS (
    SELECT *,
        CASE
            WHEN last_day(hour_start::DATE) - hour_start::DATE >= 3 THEN 'ordinary'
            WHEN month(hour_start) IN (3, 6, 9, 12) THEN 'quarter_end'
            ELSE 'month_end'
        END AS phase,
        avg(demand) FILTER (phase = 'ordinary') OVER (PARTITION BY pool_id, dayofweek(hour_start)) AS usual
    FROM hourly_demand
)
SELECT team_id, workload_type, phase, count(*) AS pool_hours, sum(demand) AS gpu_hours, count(usual) AS compared_hours,
    sum(demand) FILTER (usual IS NOT NULL) / nullif(sum(usual), 0) AS load_index
FROM hours GROUP BY ALL
