-- uses: billing_facts
WITH lines AS (
    SELECT charge_type, net_cost_usd, recorded_at::DATE - usage_end_date AS delay,
        if(real_month, datediff('month', usage_start_date, TRY_CAST(invoice_month || '-01' AS DATE)), NULL) AS lag
    FROM billing_facts
)
SELECT charge_type, lag::INT AS lag_months, count(*) AS billing_rows, sum(net_cost_usd) AS net_cost_usd,
    min(delay)::INT AS min_delay_days, avg(delay) AS avg_delay_days, max(delay)::INT AS max_delay_days
FROM lines GROUP BY ALL
