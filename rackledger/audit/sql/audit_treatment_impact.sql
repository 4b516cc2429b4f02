-- uses: clean_usage, clean_billing
WITH issues(issue, treatment) AS (
    VALUES ('repeated_record_id', 'keep_one'), ('competing_records', 'keep_revision'), ('nonstandard_id', 'normalize'),
        ('missing_team', 'fill_from_inventory'), ('local_month', 'use_utc'), ('incomplete_telemetry', 'keep_null'),
        ('event_scope', 'keep_null'), ('inapplicable_metric', 'keep_null'), ('non_usage_charge', 'keep_null'),
        ('no_contract', 'keep_null')
), omissions AS (
    SELECT list_append(list(issue), 'nothing') AS names FROM issues
), usage_rows AS (
    FROM (SELECT *, unnest((FROM omissions)) AS omitted FROM clean_usage)
    WHERE omitted NOT IN ('repeated_record_id', 'competing_records')
    UNION ALL BY NAME
    SELECT *, 'competing_records' AS omitted FROM distinct_usage
    UNION ALL BY NAME
    SELECT *, 'repeated_record_id' AS omitted FROM typed_usage u
    WHERE usage_record_id_normalized LIKE '%-R' OR NOT EXISTS (
        FROM distinct_usage r
        WHERE r.revision AND r.timestamp_utc = u.timestamp_utc
            AND r.resource_pool_id_normalized = u.resource_pool_id_normalized
    )
), placed AS (
    SELECT *, if(omitted = 'nonstandard_id' AND team_id_normalized IS NOT NULL, team_id, team_id_normalized) AS team,
        strftime(timestamp_utc + to_hours(if(omitted = 'local_month', 8, 0)), '%Y-%m') AS month,
        if(omitted = 'incomplete_telemetry', 0, NULL) AS blank
    FROM usage_rows
), figures AS (
    FROM (
        SELECT omitted, 'utilization' AS analysis, [team, month] AS place,
            avg(coalesce(gpu_utilization_pct, blank)) AS value
        FROM placed GROUP BY ALL
        UNION ALL
        SELECT omitted, 'sla', [team, month], avg(coalesce(availability_pct, blank)) FROM placed GROUP BY ALL
        UNION ALL
        SELECT omitted, 'growth', [team, month, volume_unit], sum(business_volume) FROM placed GROUP BY ALL
        UNION ALL
        SELECT omitted, 'cost',
            [
                CASE
                    WHEN omitted = 'nonstandard_id' AND team_id_normalized IS NOT NULL THEN team_id
                    WHEN omitted = 'missing_team' THEN team_id_normalized
                    ELSE attributed_team_id
                END,
                invoice_month
            ],
            sum(net_cost_usd)
        FROM (SELECT *, unnest((FROM omissions)) AS omitted FROM clean_billing)
        WHERE charge_type <> 'UnusedCommitment' GROUP BY ALL
    )
    WHERE value IS NOT NULL
), compared AS (
    SELECT issue, analysis, place, max(value) FILTER (omitted = 'nothing') AS treated,
        max(value) FILTER (omitted = issue) AS untreated, abs(treated - untreated) AS move
    FROM issues JOIN figures ON omitted IN ('nothing', issue) GROUP BY issue, analysis, place
)
SELECT issue, analysis, treatment, count(treated) AS figures,
    count(place) FILTER (move IS NULL OR move > 0.0001) AS changed_figures,
    coalesce(max(move) FILTER (move > 0.0001), 0) AS largest_change
FROM (SELECT *, unnest(['cost', 'utilization', 'sla', 'growth']) AS analysis FROM issues)
LEFT JOIN compared USING (issue, analysis)
GROUP BY ALL
