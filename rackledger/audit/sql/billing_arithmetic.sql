-- uses: audit_first_pass
FROM audit_first_pass WHERE check_name = 'formula_error'
