-- uses: typed_telemetry
SELECT * EXCLUDE (delivered) FROM typed_telemetry WHERE NOT delivered
