-- uses: audit_context
SELECT measure, value FROM audit_context WHERE field_name = 'usage.usage_record_id'
