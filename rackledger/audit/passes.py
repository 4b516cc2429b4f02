"""The four audit passes, from broad data quality checks to the evidence for each cleaning rule.

Each pass takes the raw tables and returns reports keyed by name. The first report is its primary result.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.audit import completeness, matching, uniqueness, validity
from rackledger.functions.parsing import to_number
from rackledger.functions.text import is_blank
from rackledger.operators.reshape import with_labels, measure, union_by_name
from rackledger.schema import BILLING, EVENTS, INVENTORY, USAGE, Table

RawTables = Mapping[Table, DataFrame]

CORE_METRICS = (
    "allocated_gpu_count",
    "active_gpu_count",
    "gpu_utilization_pct",
    "memory_utilization_pct",
    "availability_pct",
)
SERVICE_METRICS = ("p95_latency_ms", "queue_time_seconds")
REQUIRED_PARSEABLE_COLUMNS = (
    "gpu_utilization_pct",
    "memory_utilization_pct",
    "timestamp_utc",
)
JOIN_KEYS = ("resource_pool_id", "team_id")


class AuditedTables(dict[Table, DataFrame]):
    """Raw tables plus the small usage subsets needed for duplicate checks, computed once and shared across passes."""

    @cached_property
    def sharing_a_record_id(self) -> DataFrame:
        return uniqueness.sharing_a_record_id(self[USAGE])

    @cached_property
    def sharing_a_pool_hour(self) -> DataFrame:
        return uniqueness.sharing_a_pool_hour(self[USAGE])


def count_duplicate_keys(raw: RawTables) -> DataFrame:
    """Count the raw key values that occur more than once in each table."""
    return union_by_name(
        validity.run_checks(
            uniqueness.repeated_keys(df, table),
            table,
            {("duplicate_keys", table.key): F.count("*")},
        )
        for table, df in raw.items()
    )


def compute_pool_match_rates(raw: RawTables) -> DataFrame:
    return union_by_name(
        matching.pool_match(raw[table], table, raw[INVENTORY])
        for table in (USAGE, BILLING)
    )


def compute_row_match_rates(raw: RawTables) -> DataFrame:
    """Compute row-level inventory match rates. Billing lines without a pool can be valid, so they are excluded."""
    tables_to_check = {
        USAGE: raw[USAGE],
        BILLING: raw[BILLING].filter(~is_blank("resource_pool_id")),
    }
    return union_by_name(
        with_labels(matching.row_match(df, raw[INVENTORY]), table_name=table.name)
        for table, df in tables_to_check.items()
    )


def first_pass(raw: AuditedTables) -> dict[str, DataFrame]:
    """Check duplicate keys, blanks, ranges, unparseable values, billing arithmetic, id formats and pool matches."""
    table_checks = {
        USAGE: {
            **validity.range_checks(CORE_METRICS),
            **validity.unreadable_checks(USAGE, REQUIRED_PARSEABLE_COLUMNS),
            **validity.id_format_checks(JOIN_KEYS),
        },
        BILLING: {**validity.formula_check(), **validity.id_format_checks(JOIN_KEYS)},
    }
    row_checks = [
        validity.run_checks(
            df,
            table,
            {**validity.blank_checks(table.columns), **table_checks.get(table, {})},
        )
        for table, df in raw.items()
    ]
    time_range = validity.usage_time_range(raw[USAGE])
    months = validity.run_checks(
        time_range, USAGE, {("months", "timestamp_utc"): F.col("utc_months")}
    )
    duplicate_keys = count_duplicate_keys(raw | {USAGE: raw.sharing_a_record_id})
    return {
        "audit_first_pass": union_by_name(
            [*row_checks, duplicate_keys, months, compute_pool_match_rates(raw)]
        ),
        "business_duplicates_top": uniqueness.busiest_pool_hours(
            raw.sharing_a_pool_hour
        ),
        "usage_time_range": time_range,
    }


def detail_pass(raw: AuditedTables) -> dict[str, DataFrame]:
    """Report duplicate types, service metric ranges, match rate gains from id normalization, and unscoped events."""
    range_aggs = {
        f"{name}_{column}": agg_func(to_number(column))
        for column in SERVICE_METRICS
        for name, agg_func in {"min": F.min, "max": F.max}.items()
    }
    unscoped_events = completeness.events_without_scope(raw[EVENTS])
    results = [
        with_labels(
            uniqueness.duplicate_kinds(raw.sharing_a_pool_hour), table_name=USAGE.name
        ),
        with_labels(measure(raw[USAGE], range_aggs), table_name=USAGE.name),
        compute_row_match_rates(raw),
        with_labels(
            measure(unscoped_events, {"rows_missing_scope": F.count("*")}),
            table_name=EVENTS.name,
        ),
    ]
    return {
        "audit_detail": union_by_name(results),
        "events_missing_scope": unscoped_events,
    }


def context_pass(raw: AuditedTables) -> dict[str, DataFrame]:
    """Report blanks by workload and charge type, observed enum values, and business rule violations."""

    def count_by_field(source: str, table: Table, field: str, columns=()) -> DataFrame:
        counts = completeness.blanks_by(raw[table], field, columns).withColumnRenamed(
            field, "field_value"
        )
        return with_labels(counts, field_name=f"{source}.{field}")

    results = [
        count_by_field("usage", USAGE, "workload_type", completeness.WORKLOAD_METRICS),
        count_by_field("usage", USAGE, "telemetry_status"),
        count_by_field("billing", BILLING, "charge_type", completeness.CHARGE_DETAILS),
        count_by_field("billing", BILLING, "procurement_model"),
        with_labels(
            uniqueness.repeated_id_payloads(raw.sharing_a_record_id),
            field_name="usage.usage_record_id",
        ),
    ]
    return {
        "audit_context": union_by_name(results),
        "business_rule_violations": validity.rule_violations(raw),
    }


def resolution_pass(raw: AuditedTables) -> dict[str, DataFrame]:
    """Report evidence for the cleaning rules: telemetry blanks, missing teams, contracts and conflicting records."""
    conflict_groups = uniqueness.rival_groups(raw.sharing_a_pool_hour)
    sections = {
        "team": completeness.recoverable_teams(raw[BILLING], raw[INVENTORY]),
        "telemetry": completeness.core_metric_blanks(raw[USAGE]),
        "contract": completeness.contract_presence(raw[BILLING]),
        "conflict": uniqueness.rival_payloads(conflict_groups),
        "status_mix": uniqueness.rival_status_mixes(conflict_groups),
    }

    def rename_group_columns(df: DataFrame) -> DataFrame:
        group_columns = [
            column for column in df.columns if column not in ("measure", "value")
        ]
        return df.withColumnsRenamed(
            {
                column: f"group_{index}"
                for index, column in enumerate(group_columns, start=1)
            }
        )

    results = [
        with_labels(rename_group_columns(df), section=name)
        for name, df in sections.items()
    ]
    return {"audit_resolution": union_by_name(results)}
