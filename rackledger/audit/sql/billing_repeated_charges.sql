-- uses: billing_facts
SELECT billing_line_id, pool_id, team_id, charge_type, usage_start_date, usage_end_date, net_cost_usd,
    count(*) OVER charge AS copies,
    if(count(DISTINCT billing_line_id_normalized) OVER charge > 1, 'reissued', 'exported_again') AS kind
FROM billing_facts WHERE net_cost_usd IS NOT NULL
WINDOW charge AS (PARTITION BY pool_id, team_id, charge_type, usage_start_date, usage_end_date, net_cost_usd)
QUALIFY copies > 1
