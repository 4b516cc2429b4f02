-- uses: raw_cells
WITH dictionary(column_name, words) AS (VALUES
    ('workload_type', 'Inference Batch Training'),
    ('volume_unit', 'requests k_pages jobs'),
    ('telemetry_status', 'complete partial late'),
    ('charge_type', 'Usage Commitment Credit Adjustment Support UnusedCommitment'),
    ('procurement_model', 'Reserved SavingsPlan Owned OnDemand'),
    ('currency', 'USD'),
    ('failover_role', 'Primary WarmStandby DR None'),
    ('environment', 'Production Research Development'),
    ('priority_tier', 'P0 P1 P2 P3'),
    ('event_type', 'Launch Customer Campaign TrainingRun Incident Migration Procurement Pricing Capacity'),
    ('severity', 'info low medium high critical')
)
SELECT table_name, column_name, cell AS value, list_contains(string_split(words, ' '), cell) AS allowed,
    count(*) AS row_count
FROM raw_cells JOIN dictionary USING (column_name) GROUP BY ALL
