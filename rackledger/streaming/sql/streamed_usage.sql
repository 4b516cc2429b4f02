-- uses: distinct_usage
SELECT * EXCLUDE (team_id, product_id), resource_pool_id_normalized AS pool_id, team_id_normalized AS team_id,
    product_id_normalized AS product_id, timestamp_utc::DATE AS day
FROM distinct_usage WHERE timestamp_utc IS NOT NULL
