-- uses: audit_resolution
SELECT group_1 AS status_combination, measure, value FROM audit_resolution WHERE section = 'status_mix'
