-- uses: source_inventory
SELECT DISTINCT table_name, row_count FROM source_inventory
