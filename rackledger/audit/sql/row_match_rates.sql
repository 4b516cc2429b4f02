-- uses: audit_detail
FROM audit_detail WHERE measure = 'rows_checked' OR contains(measure, '_match')
