-- uses: usage_facts, pool_facts
WITH taken AS (
    SELECT region, u.workload_type, timestamp_utc, gpu_utilization_pct AS utilization,
        avg(gpu_utilization_pct) OVER (PARTITION BY region, u.workload_type) AS overall
    FROM usage_facts u LEFT JOIN pool_facts USING (pool_id)
    WHERE timestamp_utc IS NOT NULL AND gpu_utilization_pct BETWEEN 0 AND 100
)
SELECT region, workload_type, isodow(timestamp_utc)::INT AS weekday, hour(timestamp_utc)::INT AS hour_of_day,
    count(*) AS usage_rows, avg(utilization) AS avg_utilization_pct, avg(utilization / nullif(overall, 0)) AS load_index
FROM taken GROUP BY ALL
