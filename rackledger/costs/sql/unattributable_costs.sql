-- uses: ledger_lines, pool_facts
SELECT billing_line_id, invoice_month, charge_type, l.pool_id, l.team_id, net_cost_usd,
    concat_ws(',',
        if(l.team_id IS NULL, 'no_team', NULL),
        if(l.pool_id IS NOT NULL AND p.pool_id IS NULL, 'unknown_pool', NULL),
        if(p.pool_id IS NOT NULL AND product_id IS NULL, 'no_product', NULL),
        if(period_days IS NULL, 'bad_period', NULL),
        if(net_cost_usd IS NULL, 'no_amount', NULL)
    ) AS reasons
FROM ledger_lines l LEFT JOIN pool_facts p ON l.pool_id = p.pool_id WHERE reasons <> ''
