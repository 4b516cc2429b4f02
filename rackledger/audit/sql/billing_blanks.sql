-- uses: raw_billing
SELECT *, coalesce(trim(COLUMNS('.+'), ' '), '') = '' AS "no_\0" FROM raw_billing
