-- uses: audit_context
SELECT field_value AS charge_type, measure, value FROM audit_context WHERE field_name = 'billing.charge_type'
