-- uses: typed_usage
SELECT DISTINCT *, coalesce(usage_record_id_normalized LIKE '%-R', false) AS revision FROM typed_usage
