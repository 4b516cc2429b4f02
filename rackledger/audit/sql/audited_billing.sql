-- uses: billing_blanks, cell_readings
WITH exact AS (SELECT cell, TRY_CAST(cell AS DECIMAL(30, 12)) AS amount FROM cell_readings WHERE as_number IS NOT NULL)
SELECT b.*,
    (SELECT as_audit_id FROM cell_readings WHERE cell = b.resource_pool_id) AS pool,
    (SELECT as_audit_id FROM cell_readings WHERE cell = b.team_id) AS team,
    (SELECT amount FROM exact WHERE cell = b.gross_cost_usd) AS gross,
    (SELECT amount FROM exact WHERE cell = b.discount_usd) AS discount,
    (SELECT amount FROM exact WHERE cell = b.net_cost_usd) AS net
FROM billing_blanks b
