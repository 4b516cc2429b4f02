-- uses: team_cost_growth
SELECT team_id, invoice_year, coalesce(COLUMNS('^m\d\d$'), 0)
FROM (
    SELECT team_id, invoice_month[:4]::INT AS invoice_year, 'm' || invoice_month[6:] AS month, cost_usd
    FROM team_cost_growth
) PIVOT (sum(cost_usd) FOR month IN (m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12))
