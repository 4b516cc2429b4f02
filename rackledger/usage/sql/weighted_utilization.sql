-- uses: usage_facts
SELECT usage_month, team_id, workload_type, count(*) AS usage_rows, avg(gpu_utilization_pct) AS simple_utilization_pct,
    weighted_avg(gpu_utilization_pct, if(allocated_gpu_count > 0, allocated_gpu_count, NULL))
        AS weighted_utilization_pct,
    count(gpu_utilization_pct) / count(*) AS utilization_coverage,
    count(memory_utilization_pct) / count(*) AS memory_coverage,
    count(availability_pct) / count(*) AS availability_coverage
FROM usage_facts GROUP BY usage_month, team_id, workload_type
