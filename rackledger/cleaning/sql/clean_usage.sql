-- uses: distinct_usage
SELECT * EXCLUDE (revision) FROM distinct_usage u
WHERE revision OR NOT EXISTS (
    FROM distinct_usage r
    WHERE r.revision AND r.timestamp_utc = u.timestamp_utc
        AND r.resource_pool_id_normalized = u.resource_pool_id_normalized
)
