-- uses: audit_resolution
SELECT group_1 AS charge_type, group_2 AS procurement_model, measure, value FROM audit_resolution WHERE section = 'team'
