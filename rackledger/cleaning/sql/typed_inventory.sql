-- uses: raw_inventory, cell_readings
SELECT i.* REPLACE (
        (SELECT as_integer FROM cell_readings WHERE cell = i.gpu_count) AS gpu_count,
        (SELECT as_date FROM cell_readings WHERE cell = i.start_date) AS start_date,
        (SELECT as_date FROM cell_readings WHERE cell = i.end_date) AS end_date,
        (SELECT as_number FROM cell_readings WHERE cell = i.hourly_list_price_usd) AS hourly_list_price_usd,
        (SELECT as_number FROM cell_readings WHERE cell = i.effective_hourly_rate_usd) AS effective_hourly_rate_usd
    ),
    (SELECT as_id FROM cell_readings WHERE cell = i.resource_pool_id) AS resource_pool_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = i.team_id) AS team_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = i.product_id) AS product_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = i.contract_id) AS contract_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = i.cost_center) AS cost_center_normalized
FROM raw_inventory i
