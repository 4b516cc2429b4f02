-- uses: read_cells
SELECT unnest(['minimum', 'maximum']) AS check_name, table_name, column_name,
    unnest([min(as_number), max(as_number)]) AS value
FROM read_cells WHERE table_name = 'resource_usage' AND regexp_matches(column_name, '_(count|pct|ms|seconds)$')
GROUP BY table_name, column_name
