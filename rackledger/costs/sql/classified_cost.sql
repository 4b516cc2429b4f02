-- uses: usage_month_cost, pool_facts
SELECT c.*, product_id,
    CASE
        WHEN pool_id IS NULL THEN 'shared_overhead'
        WHEN product_id IS NULL THEN 'unattributable'
        WHEN product_id = 'PRD-SHARED' THEN 'shared_platform'
        ELSE 'direct'
    END AS cost_class
FROM usage_month_cost c LEFT JOIN pool_facts USING (pool_id)
