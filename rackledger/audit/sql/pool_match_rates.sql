-- uses: audit_first_pass
FROM audit_first_pass WHERE check_name IN ('pools', 'matched_pools', 'match_rate_pct')
