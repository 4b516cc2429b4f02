-- uses: typed_telemetry
SELECT * EXCLUDE (revision)
FROM (
    SELECT DISTINCT * EXCLUDE (delivered), coalesce(usage_record_id_normalized LIKE '%-R', false) AS revision
    FROM typed_telemetry
)
QUALIFY timestamp_utc IS NULL OR resource_pool_id_normalized IS NULL
    OR revision = bool_or(revision) OVER (PARTITION BY timestamp_utc, resource_pool_id_normalized)
