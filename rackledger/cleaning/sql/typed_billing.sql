-- uses: raw_billing, cell_readings
SELECT b.* REPLACE (
        (SELECT as_date FROM cell_readings WHERE cell = b.usage_start_date) AS usage_start_date,
        (SELECT as_date FROM cell_readings WHERE cell = b.usage_end_date) AS usage_end_date,
        (SELECT as_number FROM cell_readings WHERE cell = b.billed_gpu_hours) AS billed_gpu_hours,
        (SELECT as_number FROM cell_readings WHERE cell = b.unit_rate_usd) AS unit_rate_usd,
        (SELECT as_number FROM cell_readings WHERE cell = b.gross_cost_usd) AS gross_cost_usd,
        (SELECT as_number FROM cell_readings WHERE cell = b.discount_usd) AS discount_usd,
        (SELECT as_number FROM cell_readings WHERE cell = b.net_cost_usd) AS net_cost_usd,
        (SELECT as_instant FROM cell_readings WHERE cell = b.recorded_at) AS recorded_at
    ),
    (SELECT as_id FROM cell_readings WHERE cell = b.billing_line_id) AS billing_line_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = b.resource_pool_id) AS resource_pool_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = b.team_id) AS team_id_normalized,
    (SELECT as_id FROM cell_readings WHERE cell = b.contract_id) AS contract_id_normalized
FROM raw_billing b
