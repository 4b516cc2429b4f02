-- uses: distinct_usage, declared_types
WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (team_id_normalized AS team_id, product_id_normalized AS product_id) FROM distinct_usage
    )
), cells AS (
    FROM as_text UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (timestamp_utc, resource_pool_id_normalized, revision)))
    )
), paired AS (
    SELECT column_name, o.cell AS was, r.cell AS now, true AS found
    FROM cells o JOIN cells r USING (timestamp_utc, resource_pool_id_normalized, column_name)
    WHERE o.revision = 'false' AND r.revision = 'true'
)
SELECT column_name AS field_name, count(found) AS pairs,
    count(*) FILTER (was <> now) AS changed_pairs,
    count(now) FILTER (was IS NULL) AS filled_pairs,
    count(was) FILTER (now IS NULL) AS cleared_pairs,
    avg(abs(TRY_CAST(now AS DOUBLE) - TRY_CAST(was AS DOUBLE))) FILTER (was <> now AND declared_type <> 'text')
        AS mean_abs_change
FROM declared_types LEFT JOIN paired USING (column_name)
WHERE table_name = 'resource_usage' AND position >= 4
GROUP BY ALL
