-- uses: billing_facts
-- One row per billing line and day of its period, or one without a day. The line's share on it is its part.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM billing_facts)
SELECT *, 1 / coalesce(period_days, 1) AS part, strftime(day, '%Y-%m') AS usage_month
FROM (
    SELECT *, usage_start_date + unnest(coalesce(range(period_days), [NULL]))::INT AS day FROM numbered
)
