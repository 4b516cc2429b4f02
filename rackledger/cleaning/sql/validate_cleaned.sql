-- uses: usage_facts, billing_facts, pool_facts
SELECT 'duplicate_usage_key' AS check_name, pool_id, timestamp_utc, NULL::VARCHAR AS billing_line_id,
    count(*) AS offending_rows
FROM usage_facts WHERE pool_id IS NOT NULL AND timestamp_utc IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'unattributed_line', NULL, NULL, billing_line_id, count(*) FROM billing_facts WHERE team_id IS NULL GROUP BY ALL
UNION ALL
SELECT 'unknown_billing_pool', pool_id, NULL, NULL, count(*)
FROM billing_facts ANTI JOIN pool_facts USING (pool_id) WHERE pool_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'duplicate_inventory_pool', pool_id, NULL, NULL, inventory_rows FROM pool_facts WHERE inventory_rows > 1
