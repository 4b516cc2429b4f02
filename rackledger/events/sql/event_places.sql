-- uses: typed_events, usage_facts, billing_facts, pool_facts
-- Each usable event, with every combination of team, product and region in the data that its scope includes.
WITH places AS (
    SELECT [team_id, product_id, region] AS place FROM pool_facts
    UNION SELECT [u.team_id, u.product_id, region] FROM usage_facts u LEFT JOIN pool_facts USING (pool_id)
    UNION SELECT [b.team_id, product_id, region] FROM billing_facts b LEFT JOIN pool_facts USING (pool_id)
)
SELECT event_id, event_type, starts, ends, place
FROM typed_events LEFT JOIN places
    ON (team_id IS NULL OR team_id = place[1]) AND (product_id IS NULL OR product_id = place[2])
    AND (region IS NULL OR region = place[3])
WHERE starts <= coalesce(ends, starts)
