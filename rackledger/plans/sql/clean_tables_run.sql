-- uses: clean_usage, clean_billing
WITH sizes AS (
    SELECT table_name, count(*) // count(DISTINCT column_name) AS rows_before,
        if(table_name = 'resource_usage', (SELECT count(*) FROM clean_usage), rows_before) AS rows_after
    FROM raw_cells GROUP BY table_name
)
SELECT *, rows_before - rows_after AS rows_removed, 'rows_removed' AS metric_name, rows_removed AS metric_value
FROM sizes
UNION ALL
SELECT 'pipeline', NULL, NULL, NULL, * FROM (VALUES
    ('exact_duplicate_rows_removed', (SELECT count(*) FROM typed_usage) - (SELECT count(*) FROM distinct_usage)),
    ('superseded_rows_removed', (SELECT count(*) FROM distinct_usage) - (SELECT count(*) FROM clean_usage)),
    ('team_ids_inferred_from_inventory',
        (SELECT count(attributed_team_id) - count(team_id_normalized) FROM clean_billing))
)
