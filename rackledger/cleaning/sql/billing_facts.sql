-- uses: clean_billing
SELECT * EXCLUDE (team_id, contract_id),
    resource_pool_id_normalized AS pool_id, attributed_team_id AS team_id, contract_id_normalized AS contract_id,
    CASE WHEN usage_end_date >= usage_start_date THEN usage_end_date - usage_start_date + 1 END AS period_days,
    regexp_full_match(invoice_month, '\d{4}-(0[1-9]|1[0-2])') AS real_month
FROM clean_billing
