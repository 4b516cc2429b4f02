-- uses: ledger_lines, usage_facts, pool_facts
WITH mentions AS (
    SELECT pool_id, team_id, product_id, region, procurement_model FROM pool_facts
    UNION ALL BY NAME SELECT pool_id, team_id, product_id, day FROM usage_facts
    UNION ALL BY NAME
    SELECT pool_id, team_id, procurement_model, unnest([usage_start_date, usage_end_date]) AS day FROM ledger_lines
), dimensions AS (
    SELECT count(DISTINCT pool_id) AS dim_pool, count(DISTINCT team_id) AS dim_team,
        count(DISTINCT product_id) AS dim_product, count(DISTINCT region) AS dim_region,
        count(DISTINCT procurement_model) AS dim_procurement, coalesce(max(day) - min(day) + 1, 0) AS dim_date
    FROM mentions
)
SELECT *, NULL::DOUBLE AS control_total, 0::BIGINT AS orphan_rows
FROM dimensions UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_billing', count(*), coalesce(sum(net_cost_usd), 0), 0 FROM ledger_lines
UNION ALL
SELECT 'fact_usage', count(DISTINCT (day, pool_id, team_id, product_id, volume_unit)),
    coalesce(sum(allocated_gpu_count), 0), 0
FROM usage_facts
