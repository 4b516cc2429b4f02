"""Audit issue report: the severity, affected row count and an example record for each issue type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.audit.uniqueness import competing_records, repeated_keys
from rackledger.audit.validity import is_nonstandard
from rackledger.functions.numeric import total
from rackledger.functions.parsing import to_instant
from rackledger.functions.text import is_blank
from rackledger.operators.reshape import (
    explode_rows,
    with_labels,
    literal_rows,
    union_by_name,
)
from rackledger.schema import (
    BILLING,
    EVENTS,
    NON_HOURLY_CHARGES,
    QUEUED_WORKLOADS,
    UNCOMMITTED_MODELS,
    USAGE,
    Table,
)

# major: distorts results unless cleaned. noise: expected at a low rate. structural: blank by design.
# repairable: recoverable from another table. method: depends on a methodology choice that the analysis must document.
ISSUE_SEVERITIES = {
    "repeated_record_id": "major",
    "competing_records": "major",
    "nonstandard_id": "major",
    "incomplete_telemetry": "noise",
    "event_scope": "noise",
    "inapplicable_metric": "structural",
    "non_usage_charge": "structural",
    "no_contract": "structural",
    "missing_team": "repairable",
    "local_month": "method",
}


def _build_row_issue_conditions(local_zone: str) -> dict[Table, dict[str, Column]]:
    nonstandard_id = is_nonstandard("resource_pool_id") | is_nonstandard("team_id")
    status = F.col("telemetry_status")
    workload = F.col("workload_type")
    timestamp = F.col("instant")
    missing_utilization = is_blank("gpu_utilization_pct") | is_blank(
        "memory_utilization_pct"
    )
    return {
        USAGE: {
            "nonstandard_id": nonstandard_id,
            "incomplete_telemetry": ((status == "partial") & missing_utilization)
            | ((status == "late") & is_blank("availability_pct")),
            "inapplicable_metric": (
                (workload == "Inference") & is_blank("queue_time_seconds")
            )
            | (workload.isin(*QUEUED_WORKLOADS) & is_blank("p95_latency_ms")),
            "local_month": F.month(F.from_utc_timestamp(timestamp, local_zone))
            != F.month(timestamp),
        },
        BILLING: {
            "nonstandard_id": nonstandard_id,
            "non_usage_charge": F.col("charge_type").isin(*NON_HOURLY_CHARGES)
            & is_blank("billed_gpu_hours"),
            "no_contract": F.col("procurement_model").isin(*UNCOMMITTED_MODELS)
            & is_blank("contract_id"),
            "missing_team": is_blank("team_id"),
        },
        EVENTS: {"event_scope": is_blank("team_id") | is_blank("product_id")},
    }


def _count_affected_rows(
    raw_df: DataFrame, table: Table, conditions: Mapping[str, Column]
) -> DataFrame:
    issue_stats = explode_rows(
        {
            "issue": issue,
            "id": F.min(F.when(F.col(issue), F.col(table.key))),
            "count": F.count_if(issue),
        }
        for issue in conditions
    )
    return raw_df.withColumns(conditions).select(issue_stats)


def _summarize_duplicate_groups(usage: DataFrame) -> DataFrame:
    groups = {
        "repeated_record_id": repeated_keys(usage, USAGE),
        "competing_records": competing_records(usage),
    }
    return union_by_name(
        with_labels(df.select(F.col(USAGE.key).alias("id"), "count"), issue=issue)
        for issue, df in groups.items()
    )


def build_issue_report(
    raw: Mapping[Table, DataFrame], local_zone: str = "+08:00"
) -> DataFrame:
    """Return one row per issue in ``ISSUE_SEVERITIES``.

    'local_month' counts the rows whose month in ``local_zone`` differs from their UTC month.
    """
    usage = raw[USAGE].withColumn("instant", to_instant("timestamp_utc"))
    tables = {**raw, USAGE: usage}
    counts = [
        _count_affected_rows(tables[table], table, conditions)
        for table, conditions in _build_row_issue_conditions(local_zone).items()
    ]
    severities = literal_rows(
        usage.sparkSession,
        [
            {"issue": issue, "grade": severity}
            for issue, severity in ISSUE_SEVERITIES.items()
        ],
    )
    return (
        union_by_name([*counts, _summarize_duplicate_groups(usage), severities])
        .groupBy("issue")
        .agg(
            F.max("grade").alias("grade"),
            total("count").alias("affected_rows"),
            F.min("id").alias("example_id"),
        )
    )
