-- uses: event_places, line_days
WITH costs AS (
    SELECT line, day, net_cost_usd * part AS cost, [l.team_id, product_id, region] AS place
    FROM line_days l LEFT JOIN pool_facts USING (pool_id)
    WHERE charge_type <> 'UnusedCommitment' AND net_cost_usd IS NOT NULL
)
SELECT event_id, count(DISTINCT line) AS billing_rows, coalesce(sum(cost), 0) AS cost_usd
FROM event_places e LEFT JOIN costs c
    ON e.place IS NOT DISTINCT FROM c.place AND day BETWEEN starts::DATE AND coalesce(ends::DATE, DATE '9999-12-31')
GROUP BY ALL
