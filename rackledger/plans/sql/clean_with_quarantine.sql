-- uses: usage_facts, billing_facts, pool_facts
WITH judged(table_name, disposition, net) AS (
    SELECT 'resource_usage', 'removed', NULL::DOUBLE FROM (FROM typed_usage EXCEPT ALL FROM clean_usage)
    UNION ALL
    SELECT 'resource_usage',
        CASE
            WHEN timestamp_utc IS NULL OR pool_id IS NULL THEN 'no_key'
            WHEN count(*) OVER (PARTITION BY timestamp_utc, pool_id) > 1 THEN 'duplicate_key'
            ELSE 'published'
        END, NULL
    FROM usage_facts
    UNION ALL
    SELECT 'cloud_billing',
        CASE
            WHEN b.team_id IS NULL THEN 'unattributed'
            WHEN pool_id IS NOT NULL AND inventory_rows IS NULL THEN 'unknown_pool'
            ELSE 'published'
        END, coalesce(net_cost_usd, 0)
    FROM billing_facts b LEFT JOIN pool_facts USING (pool_id)
    UNION ALL
    SELECT 'resource_inventory', if(inventory_rows IS NULL, 'not_record', 'published'), NULL
    FROM typed_inventory LEFT JOIN pool_records USING (resource_pool_id)
)
SELECT table_name, disposition, count(*) AS row_count, sum(net) AS net_cost_usd FROM judged GROUP BY ALL
