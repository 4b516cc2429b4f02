-- uses: raw_usage
SELECT *, count(*) OVER (PARTITION BY usage_record_id) AS copies FROM raw_usage u
QUALIFY row_number() OVER (PARTITION BY usage_record_id ORDER BY telemetry_status NULLS LAST, u) = 1
