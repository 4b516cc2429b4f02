-- uses: usage_facts
WITH metrics AS (
    SELECT workload_type,
        ['gpu_utilization_pct', 'memory_utilization_pct', 'p95_latency_ms', 'queue_time_seconds', 'availability_pct']
            AS n,
        [gpu_utilization_pct, memory_utilization_pct, p95_latency_ms, queue_time_seconds, availability_pct] AS v,
        unnest(range(1, 5)) AS a
    FROM usage_facts
), paired AS (
    SELECT *, v[a] + v[b] IS NOT NULL AS whole FROM (SELECT *, unnest(range(a + 1, 6)) AS b FROM metrics)
)
SELECT workload_type, n[a] AS metric_a, n[b] AS metric_b, count(*) FILTER (whole) AS pairs,
    if(pairs >= 3 AND count(DISTINCT v[a]) FILTER (whole) > 1 AND count(DISTINCT v[b]) FILTER (whole) > 1,
        corr(v[a], v[b]), NULL) AS correlation
FROM paired GROUP BY workload_type, metric_a, metric_b
