-- uses: raw_usage
SELECT *, coalesce(trim(COLUMNS('.+'), ' '), '') = '' AS "no_\0" FROM raw_usage
