-- uses: audit_resolution
SELECT group_1 AS telemetry_status, measure, value FROM audit_resolution WHERE section = 'telemetry'
