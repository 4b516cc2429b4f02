-- uses: typed_inventory
SELECT *, count(*) OVER (PARTITION BY resource_pool_id_normalized) AS inventory_rows
FROM typed_inventory WHERE resource_pool_id_normalized IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_pool_id_normalized ORDER BY resource_pool_id) = 1
