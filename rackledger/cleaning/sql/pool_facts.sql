-- uses: pool_records
SELECT * EXCLUDE (team_id, product_id, contract_id), resource_pool_id_normalized AS pool_id,
    team_id_normalized AS team_id, product_id_normalized AS product_id, contract_id_normalized AS contract_id
FROM pool_records
