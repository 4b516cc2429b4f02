-- uses: audit_detail
SELECT measure, value::BIGINT AS value FROM audit_detail
WHERE measure IN ('duplicate_business_keys', 'extra_rows', 'same_record_id_groups', 'different_record_id_groups')
