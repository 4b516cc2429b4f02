-- uses: judged_usage
SELECT sla_id, usage_month, count(*) AS usage_rows,
    count(latency_breach) AS latency_rows, count(*) FILTER (latency_breach) AS latency_breaches,
    count(queue_breach) AS queue_rows, count(*) FILTER (queue_breach) AS queue_breaches,
    avg(j.availability_pct) AS availability_pct, count(j.availability_pct) / count(*) AS availability_coverage,
    round(avg(j.availability_pct), 6) >= availability_target_pct AS availability_met
FROM judged_usage j WHERE matching_rules > 0 GROUP BY sla_id, usage_month, availability_target_pct
