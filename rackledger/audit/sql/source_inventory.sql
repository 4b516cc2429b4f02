-- uses: read_cells
WITH dated AS (
    SELECT *, CASE declared_type WHEN 'date' THEN as_date::TIMESTAMP WHEN 'instant' THEN as_instant END AS moment
    FROM read_cells
)
SELECT table_name, column_name, position, declared_type, count(*) AS row_count,
    count(*) FILTER (blank) AS blank_rows, avg(blank::INT) AS blank_rate,
    count(DISTINCT cell) FILTER (NOT blank) AS distinct_values, min(moment) AS earliest, max(moment) AS latest
FROM dated GROUP BY ALL
