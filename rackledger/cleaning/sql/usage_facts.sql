-- uses: clean_usage
SELECT * EXCLUDE (team_id, product_id),
    resource_pool_id_normalized AS pool_id, team_id_normalized AS team_id, product_id_normalized AS product_id,
    date_trunc('hour', timestamp_utc) AS hour_start, timestamp_utc::DATE AS day,
    strftime(timestamp_utc, '%Y-%m') AS usage_month
FROM clean_usage
