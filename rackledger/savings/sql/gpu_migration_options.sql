-- uses: usage_facts, pool_facts
WITH taken AS (
    SELECT pool_id, volume_unit, gpu_model, [p.product_id, p.workload_type, region, volume_unit] AS peers,
        active_gpu_count * hourly_list_price_usd AS cost, business_volume,
        TRY_CAST(regexp_extract(gpu_model, '-([\d.]+)GB$', 1) AS DOUBLE) AS memory,
        memory * max(memory_utilization_pct) OVER (PARTITION BY pool_id) / 100 AS needed
    FROM usage_facts JOIN pool_facts p USING (pool_id)
    WHERE active_gpu_count > 0 AND business_volume >= 0 AND gpu_model IS NOT NULL AND hourly_list_price_usd > 0
), models AS (
    SELECT peers, gpu_model, memory, sum(cost) / nullif(sum(business_volume), 0) AS unit_cost
    FROM taken WHERE list_count(peers) = 4 GROUP BY ALL
), pools AS (
    SELECT pool_id, volume_unit, gpu_model, peers, needed, sum(business_volume) AS volume FROM taken GROUP BY ALL
)
SELECT pool_id, volume_unit, own.gpu_model, other.gpu_model AS target_model, own.unit_cost AS current_unit_cost_usd,
    other.unit_cost AS target_unit_cost_usd, volume * (own.unit_cost - other.unit_cost) AS savings_usd
FROM pools JOIN models own USING (peers, gpu_model) JOIN models other USING (peers)
WHERE other.memory >= needed AND other.unit_cost < own.unit_cost
QUALIFY row_number() OVER (PARTITION BY pool_id, volume_unit ORDER BY other.unit_cost, other.gpu_model) = 1
