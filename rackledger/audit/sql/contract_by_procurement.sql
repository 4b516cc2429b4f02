-- uses: audit_resolution
SELECT group_1 AS procurement_model, measure, value FROM audit_resolution WHERE section = 'contract'
