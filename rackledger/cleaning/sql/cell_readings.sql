-- uses: all_texts
-- Every text in the tables, read in every way that the data dictionary knows.
WITH texts AS (
    SELECT cell, trim(cell, ' ') AS trimmed,
        regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
    FROM all_texts
)
SELECT cell,
    nullif(replace(upper(stripped), '_', '-'), '') AS as_id,
    nullif(replace(upper(trimmed), '_', '-'), '') AS as_audit_id,
    CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(trimmed AS DOUBLE))
        THEN TRY_CAST(trimmed AS DOUBLE) END AS as_number,
    CASE WHEN as_number = floor(as_number) AND abs(as_number) < 1e15 THEN TRY_CAST(as_number AS BIGINT) END
        AS as_integer,
    CASE WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d') THEN TRY_CAST(trimmed AS DATE) END AS as_date,
    CASE WHEN regexp_full_match(trimmed,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN TRY_CAST(regexp_replace(trimmed, '([T ][\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS as_instant,
    CASE lower(stripped) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean
FROM texts
