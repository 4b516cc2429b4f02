-- uses: read_cells
SELECT table_name, column_name,
    count(*) AS row_count,
    count(*) - count(as_id) AS null_rows,
    count(*) FILTER (as_id <> cell) AS changed_rows,
    count(DISTINCT cell) FILTER (as_id IS NOT NULL) AS distinct_before,
    count(DISTINCT as_id) AS distinct_after
FROM read_cells WHERE ends_with(column_name, '_id') OR column_name = 'cost_center'
GROUP BY ALL
