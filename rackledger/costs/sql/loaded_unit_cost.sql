-- uses: shared_allocation
WITH units AS (
    SELECT a.usage_month, a.product_id, volume_unit, direct_usd, total_usd,
        sum(greatest(business_volume, 0))::BIGINT AS business_volume,
        if(driver_hours > 0, sum(greatest(active_gpu_count, 0)) / driver_hours, 1) AS share
    FROM shared_allocation a
    LEFT JOIN usage_facts u ON u.usage_month = a.usage_month AND u.product_id = a.product_id AND driver_hours > 0
    WHERE a.product_id IS NOT NULL
    GROUP BY a.usage_month, a.product_id, volume_unit, direct_usd, total_usd, driver_hours
)
SELECT usage_month, product_id, volume_unit, business_volume,
    share * direct_usd AS direct_usd, share * total_usd AS loaded_usd,
    share * units.direct_usd / nullif(business_volume, 0) AS direct_per_unit_usd,
    share * total_usd / nullif(business_volume, 0) AS loaded_per_unit_usd
FROM units
