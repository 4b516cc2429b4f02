-- uses: product_months
WITH amounts AS (
    SELECT usage_month, product_id,
        shared * driver_hours / sum(driver_hours) OVER whole AS by_active_usd,
        shared * allocated_hours / nullif(sum(allocated_hours) OVER whole, 0) AS by_allocated_usd,
        shared * greatest(direct_usd, 0) / nullif(sum(greatest(direct_usd, 0)) OVER whole, 0) AS by_direct_cost_usd,
        shared / count(*) OVER whole AS equal_usd
    FROM product_months WHERE driver_hours > 0 WINDOW whole AS (PARTITION BY usage_month)
)
SELECT *, round(greatest(*COLUMNS('_usd$')) - least(*COLUMNS('_usd$')), 2) AS spread_usd FROM amounts
