-- uses: raw_usage, raw_billing, raw_inventory, raw_rules, raw_events
SELECT 'resource_usage' AS table_name, * FROM raw_usage UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'cloud_billing', * FROM raw_billing UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'resource_inventory', * FROM raw_inventory UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'team_sla', * FROM raw_rules UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'business_events', * FROM raw_events UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
