-- uses: usage_month_cost, ledger_lines
SELECT month, coalesce(sum(invoiced), 0) AS invoiced_usd, coalesce(sum(used), 0) AS used_usd,
    coalesce(sum(used) FILTER (invoice IS DISTINCT FROM month), 0) AS invoiced_elsewhere_usd
FROM (
    SELECT if(real_month, invoice_month, NULL) AS month, net_cost_usd AS invoiced
    FROM ledger_lines WHERE net_cost_usd IS NOT NULL
    UNION ALL BY NAME
    SELECT usage_month AS month, cost_usd AS used,
        if(invoice_month IN (SELECT invoice_month FROM ledger_lines WHERE real_month), invoice_month, NULL) AS invoice
    FROM usage_month_cost
)
GROUP BY month
