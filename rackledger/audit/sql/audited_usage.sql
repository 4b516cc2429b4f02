-- uses: usage_blanks, cell_readings
SELECT u.*,
    (SELECT as_audit_id FROM cell_readings WHERE cell = u.resource_pool_id) AS pool,
    (SELECT as_audit_id FROM cell_readings WHERE cell = u.team_id) AS team,
    (SELECT as_audit_id FROM cell_readings WHERE cell = u.product_id) AS product,
    (SELECT as_instant FROM cell_readings WHERE cell = u.timestamp_utc) AS instant
FROM usage_blanks u
