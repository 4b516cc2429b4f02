-- uses: usage_months
WITH facts AS (
    SELECT *, date_trunc('month', day) AS month FROM usage_facts
    WHERE product_id IS NOT NULL AND volume_unit IS NOT NULL AND day IS NOT NULL
), rates AS (
    SELECT product_id, volume_unit, month, year(month) * 12 + month(month) AS x,
        sum(greatest(business_volume, 0)) / day(last_day(month)) AS volume,
        sum(greatest(active_gpu_count, 0)) / day(last_day(month)) AS hours
    FROM (SELECT *, unnest((FROM usage_months)) AS month FROM (SELECT DISTINCT product_id, volume_unit FROM facts))
    LEFT JOIN facts USING (product_id, volume_unit, month) GROUP BY product_id, volume_unit, month
), projected AS (
    SELECT product_id, volume_unit, horizon, max(month) + to_months(horizon) AS target,
        max(x) + horizon - avg(x) AS ahead,
        avg(volume) + if(count(*) > 1, regr_slope(volume, x), 0) * ahead AS volume_rate,
        avg(hours) + if(count(*) > 1, regr_slope(hours, x), 0) * ahead AS hours_rate
    FROM (SELECT *, unnest(range(1, 7))::INT AS horizon FROM rates) GROUP BY product_id, volume_unit, horizon
)
SELECT product_id, volume_unit, horizon, strftime(target, '%Y-%m') AS forecast_month,
    greatest(volume_rate, 0) * day(last_day(target)) AS forecast_volume,
    greatest(hours_rate, 0) * day(last_day(target)) AS forecast_gpu_hours
FROM projected
