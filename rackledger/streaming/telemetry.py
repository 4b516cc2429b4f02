"""Streaming jobs over raw usage rows: cleaning, rolling utilization, SLA alerts and saturation sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.convert import prepare_table
from rackledger.cleaning.usage import clean_usage_parts, is_revision
from rackledger.fleet import prepare_usage_for_analysis
from rackledger.functions.dates import hour_number
from rackledger.functions.text import hash_row
from rackledger.operators.joins import join_null_safe
from rackledger.operators.spans import merge_spans
from rackledger.schema import USAGE
from rackledger.service.compliance import find_breaches, worst_breaches
from rackledger.service.rules import evaluate_sla
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.stored_table import StoredTable
from rackledger.sources.workspace import materialize
from rackledger.streaming.jobs import StreamJob, TableStream

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

SATURATED_PCT = 90
SESSION_GAP = timedelta(hours=2)
MIN_SESSION_READINGS = 3

_READING_KEYS = ["pool_id", "timestamp_utc"]


def typed_usage(raw: DataFrame) -> DataFrame:
    """Convert raw usage rows to the analysis schema without applying cleaning rules."""
    return prepare_usage_for_analysis(prepare_table(raw, USAGE))


def clean_usage_job(raw: TableStream, output: OutputFolder) -> StreamJob:
    """Build a job that maintains the usage table by cleaning each batch with the stored rows for the same days."""
    table = StoredTable(
        output.path_of(USAGE.name),
        prepare_table(raw.like, USAGE),
        "timestamp_utc",
        by="day",
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            materialize(prepare_table(batch, USAGE)), clean_usage_parts, batch_id
        )

    return StreamJob(output, raw, apply_batch, table.read)


def _original_readings(raw: DataFrame) -> DataFrame:
    typed_df = prepare_table(raw, USAGE).withColumn("content", hash_row(*USAGE.columns))
    return prepare_usage_for_analysis(typed_df.filter(~is_revision())).select(
        "timestamp_utc",
        "usage_record_id",
        "content",
        "team_id",
        "active_gpu_count",
        "gpu_utilization_pct",
    )


def _aggregate_windows(parts: DataFrame) -> DataFrame:
    metric_columns = (
        "usage_rows",
        "active_gpu_hours",
        "utilization_sum",
        "utilization_rows",
    )
    return parts.groupBy("window_start", "team_id").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def _partial_window_aggregates(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per window. Pre-aggregate by slide so only the sums are replicated across windows."""
    slide_totals = readings.groupBy(
        F.window("timestamp_utc", WINDOW_SLIDE)["start"].alias("slide"), "team_id"
    ).agg(
        F.count("*").alias("usage_rows"),
        F.sum("active_gpu_count").alias("active_gpu_hours"),
        F.sum("gpu_utilization_pct").alias("utilization_sum"),
        F.count("gpu_utilization_pct").alias("utilization_rows"),
    )
    return slide_totals.withColumn(
        "window_start", F.window("slide", WINDOW_LENGTH, WINDOW_SLIDE)["start"]
    ).drop("slide")


def rolling_utilization_job(raw: TableStream, output: OutputFolder) -> StreamJob:
    """Build a job that tracks GPU usage per team over sliding windows, ignoring revisions and deduplicating retries."""
    dedup_keys = ["timestamp_utc", "usage_record_id", "content"]
    template_df = _original_readings(raw.like)
    seen_readings = StoredTable(
        output.path_of("seen_readings"),
        template_df.select(dedup_keys),
        "timestamp_utc",
        by="day",
    )
    windows = StoredTable(
        output.path_of("windows"),
        _aggregate_windows(_partial_window_aggregates(template_df)),
        "window_start",
        by="day",
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        readings = materialize(_original_readings(batch))
        existing_df = seen_readings.read(seen_readings.periods_of(readings))
        new_df = materialize(
            join_null_safe(readings, existing_df, dedup_keys, "left_anti").distinct()
        )
        # Update the windows first, so a replay after a failure between the writes treats the same readings as new.
        windows.merge(_partial_window_aggregates(new_df), _aggregate_windows, batch_id)
        seen_readings.append(new_df, batch_id)

    def read_result() -> DataFrame:
        avg_utilization = F.try_divide("utilization_sum", "utilization_rows").alias(
            "avg_utilization_pct"
        )
        return windows.read().select(
            "window_start", "team_id", "usage_rows", "active_gpu_hours", avg_utilization
        )

    return StreamJob(output, raw, apply_batch, read_result)


def sla_alerts_job(
    raw: TableStream, pools: DataFrame, rules: DataFrame, output: OutputFolder
) -> StreamJob:
    """Build a job that upserts the worst breach per pool, hour and metric as an alert. Alerts are never retracted."""

    def find_alerts(df: DataFrame) -> DataFrame:
        return worst_breaches(
            find_breaches(evaluate_sla(typed_usage(df), pools, rules))
        )

    alerts = StoredTable(
        output.path_of("alerts"), find_alerts(raw.like), "hour_start", by="day"
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        alerts.merge(materialize(find_alerts(batch)), worst_breaches, batch_id)

    return StreamJob(output, raw, apply_batch, alerts.read)


def _filter_saturated_readings(raw: DataFrame) -> DataFrame:
    utilization = F.col("gpu_utilization_pct")
    return (
        typed_usage(raw)
        .filter(utilization.between(SATURATED_PCT, 100))
        .select(*_READING_KEYS, utilization)
        .dropna()
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(_READING_KEYS).agg(
        F.max("gpu_utilization_pct").alias("gpu_utilization_pct")
    )


def _merge_sessions(partial_sessions: DataFrame, *keys: str) -> DataFrame:
    aggregates = [
        F.sum("readings").alias("readings"),
        F.max("peak_utilization_pct").alias("peak_utilization_pct"),
    ]
    return merge_spans(
        partial_sessions,
        ["pool_id", *keys],
        "session_start",
        "session_end",
        SESSION_GAP,
        *aggregates
    )


def _sessionize_by_day(instants: DataFrame) -> DataFrame:
    """Sessionize readings per day. Pre-aggregating by hour is safe because an hour is shorter than the session gap."""
    hourly_sessions = instants.groupBy("pool_id", hour_number("timestamp_utc")).agg(
        F.min("timestamp_utc").alias("session_start"),
        F.max("timestamp_utc").alias("session_end"),
        F.count("*").alias("readings"),
        F.max("gpu_utilization_pct").alias("peak_utilization_pct"),
    )
    return _merge_sessions(
        hourly_sessions.withColumn("day", F.to_date("session_start")), "day"
    ).drop("day")


def saturation_sessions_job(raw: TableStream, output: OutputFolder) -> StreamJob:
    """Build a job that tracks sessions in which a pool runs near capacity. A late reading may extend or merge sessions.

    All sessions, including short ones, are stored split at midnight, so a reading only affects its own day's partition.
    """
    saturated_stream = raw.map(_filter_saturated_readings)
    saturated_readings = StoredTable(
        output.path_of("saturated_instants"),
        saturated_stream.like,
        "timestamp_utc",
        by="day",
    )
    sessions = StoredTable(
        output.path_of("sessions"),
        _sessionize_by_day(saturated_stream.like),
        "session_start",
        by="day",
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        saturated_readings.merge(materialize(batch), _deduplicate_readings, batch_id)
        sessions.refresh_from(saturated_readings, _sessionize_by_day)

    def read_result() -> DataFrame:
        return _merge_sessions(sessions.read()).filter(
            F.col("readings") >= MIN_SESSION_READINGS
        )

    return StreamJob(output, saturated_stream, apply_batch, read_result)
