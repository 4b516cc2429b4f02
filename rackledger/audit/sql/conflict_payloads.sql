-- uses: audit_resolution
SELECT measure, value FROM audit_resolution WHERE section = 'conflict'
