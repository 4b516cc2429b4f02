-- uses: audit_context
SELECT field_value AS workload_type, measure, value FROM audit_context WHERE field_name = 'usage.workload_type'
