-- uses: usage_facts
WITH shares AS (
    SELECT usage_month, workload_type, count(COLUMNS('.*_(pct|ms|seconds)$')) / count(*) AS "\0"
    FROM usage_facts GROUP BY usage_month, workload_type
)
FROM shares UNPIVOT (coverage FOR metric IN (COLUMNS(* EXCLUDE (usage_month, workload_type))))
