-- uses: planning_ids
SELECT normal AS contract_id, end_date AS term_end,
    if(cancellation_fee_usd >= 0 AND isfinite(cancellation_fee_usd), cancellation_fee_usd, NULL) AS fee_usd
FROM commitment_contracts c JOIN planning_ids ON id = c.contract_id
WHERE end_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY normal ORDER BY end_date DESC, term_id) = 1
