-- uses: usage_facts, pool_facts
SELECT pool_id, count(*) AS usage_rows,
    count(*) FILTER (u.team_id <> p.team_id) AS team_conflicts,
    count(*) FILTER (u.product_id <> p.product_id) AS product_conflicts,
    count(*) FILTER (u.workload_type <> p.workload_type) AS workload_conflicts,
    count(*) FILTER (day < start_date OR day > end_date) AS outside_lifetime_rows,
    count(*) FILTER (allocated_gpu_count > gpu_count) AS over_capacity_rows
FROM usage_facts u JOIN pool_facts p USING (pool_id) GROUP BY ALL
