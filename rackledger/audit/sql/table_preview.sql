-- uses: raw_inventory
FROM raw_inventory ORDER BY ALL LIMIT 10
