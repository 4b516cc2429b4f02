-- uses: typed_rules
WITH usable AS (
    SELECT [team_id, product_id, workload_type, region] AS scope, effective_from, effective_to FROM typed_rules
    WHERE list_count(scope) = 4 AND effective_from <= coalesce(effective_to, effective_from)
), days AS (
    SELECT scope, greatest(max(effective_from), max(effective_to)) + 1 AS beyond,
        unnest(generate_series(min(effective_from), beyond, INTERVAL 1 DAY))::DATE AS day
    FROM usable GROUP BY scope
), judged AS (
    SELECT d.*,
        CASE WHEN count(u.scope) > 1 THEN 'overlap' WHEN count(u.scope) = 0 AND day < beyond THEN 'gap' END AS kind
    FROM days d LEFT JOIN usable u ON u.scope = d.scope AND day BETWEEN effective_from AND coalesce(effective_to, day)
    GROUP BY d.scope, beyond, day
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY scope, kind ORDER BY day)::INT AS run
    FROM judged WHERE kind IS NOT NULL
)
SELECT scope[1] AS team_id, scope[2] AS product_id, scope[3] AS workload_type, scope[4] AS region, kind,
    min(day) AS first_day, nullif(max(day), beyond) AS last_day
FROM runs GROUP BY scope, beyond, kind, run
