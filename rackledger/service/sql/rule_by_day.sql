-- uses: typed_usage, pool_facts, typed_rules
-- The rule in force for each pool, scope and day that usage names.
WITH asked AS (
    SELECT DISTINCT resource_pool_id_normalized AS pool_id, team_id_normalized AS team_id,
        product_id_normalized AS product_id, workload_type, timestamp_utc::DATE AS day
    FROM typed_usage
)
SELECT * EXCLUDE (region), count(*) OVER matches AS matching_rules
FROM asked
JOIN (SELECT pool_id, region FROM pool_facts) USING (pool_id)
JOIN typed_rules USING (team_id, product_id, workload_type, region)
WHERE day BETWEEN effective_from AND coalesce(effective_to, day)
WINDOW matches AS (PARTITION BY pool_id, team_id, product_id, workload_type, day)
QUALIFY row_number() OVER (matches ORDER BY effective_from DESC, sla_id) = 1
