-- uses: read_cells
WITH judged AS (
    SELECT *,
        CASE declared_type
            WHEN 'integer' THEN as_integer IS NOT NULL
            WHEN 'number' THEN as_number IS NOT NULL
            WHEN 'date' THEN as_date IS NOT NULL
            WHEN 'instant' THEN as_instant IS NOT NULL
            ELSE as_boolean IS NOT NULL
        END AS readable
    FROM read_cells WHERE declared_type <> 'text'
)
SELECT table_name, column_name, declared_type,
    count(*) FILTER (blank) AS blank_rows,
    count(*) FILTER (readable) AS converted_rows,
    count(*) FILTER (NOT blank AND NOT readable) AS failed_rows,
    min(cell) FILTER (NOT blank AND NOT readable) AS example_failure
FROM judged GROUP BY ALL
