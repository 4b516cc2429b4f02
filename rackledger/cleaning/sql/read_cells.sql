-- uses: raw_cells, cell_readings, declared_types
SELECT *, coalesce(trim(cell, ' '), '') = '' AS blank
FROM raw_cells JOIN declared_types USING (table_name, column_name) LEFT JOIN cell_readings USING (cell)
