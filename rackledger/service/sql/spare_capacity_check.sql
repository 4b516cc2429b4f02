-- uses: judged_usage
SELECT pool_id, usage_month, count(*) AS checked_rows, count(*) FILTER (spare < min_spare_capacity_pct) AS short_rows,
    min(spare) AS lowest_spare_pct, max(min_spare_capacity_pct) AS required_spare_pct
FROM (SELECT *, round(100 * (1 - active_gpu_count / gpu_count), 6) AS spare FROM judged_usage WHERE gpu_count > 0)
WHERE spare IS NOT NULL AND min_spare_capacity_pct IS NOT NULL GROUP BY ALL
