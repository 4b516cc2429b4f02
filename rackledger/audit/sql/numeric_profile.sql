-- uses: clean_usage, clean_billing, pool_records, declared_types
WITH numbers AS (
    SELECT COLUMNS('_(count|pct|volume|ms|seconds)$')::DOUBLE FROM clean_usage
    UNION ALL BY NAME SELECT COLUMNS('_(hours|usd)$')::DOUBLE FROM clean_billing
    UNION ALL BY NAME SELECT COLUMNS('_(count|usd)$')::DOUBLE FROM pool_records
), cells AS (
    FROM numbers UNPIVOT (x FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM declared_types LEFT JOIN cells USING (column_name)
WHERE declared_type IN ('integer', 'number') AND table_name <> 'team_sla'
GROUP BY ALL
