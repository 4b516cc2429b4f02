-- uses: raw_inventory, cell_readings
SELECT
    CASE grouping(team_id, gpu_model, procurement_model)
        WHEN 3 THEN 'team' WHEN 5 THEN 'gpu_model' WHEN 6 THEN 'procurement_workload' ELSE 'total'
    END AS breakdown,
    team_id, gpu_model, procurement_model, workload_type,
    count(*) AS resource_pool_count, sum(as_integer)::BIGINT AS total_gpu_count
FROM raw_inventory LEFT JOIN cell_readings ON cell = gpu_count
GROUP BY GROUPING SETS ((team_id), (gpu_model), (procurement_model, workload_type), ())
