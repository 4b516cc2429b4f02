-- uses: read_cells
SELECT as_id AS pool_id,
    count(*) FILTER (table_name = 'resource_usage') AS usage_rows,
    count(*) FILTER (table_name = 'cloud_billing') AS billing_rows,
    count(*) FILTER (table_name = 'resource_inventory') AS inventory_rows,
    if(usage_rows > 0, if(inventory_rows > 0, 'both', 'left_only'), if(inventory_rows > 0, 'right_only', NULL))
        AS usage_match,
    if(billing_rows > 0, if(inventory_rows > 0, 'both', 'left_only'), if(inventory_rows > 0, 'right_only', NULL))
        AS billing_match
FROM read_cells WHERE column_name = 'resource_pool_id' AND as_id IS NOT NULL GROUP BY as_id
