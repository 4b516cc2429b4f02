"""Join the incident stream with the telemetry stream, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.convert import prepare_table
from rackledger.fleet import prepare_for_analysis
from rackledger.functions.dates import hour_number
from rackledger.operators.reshape import union_by_name
from rackledger.schema import EVENTS
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.stored_table import StoredTable
from rackledger.sources.workspace import materialize
from rackledger.streaming.jobs import StreamJob, TableStream
from rackledger.streaming.telemetry import typed_usage

# Readings within this time window around an incident's start are attributed to the incident.
BEFORE_START = timedelta(hours=1)
AFTER_START = timedelta(hours=24)


def _extract_incidents(raw_events: DataFrame) -> DataFrame:
    return (
        prepare_for_analysis(prepare_table(raw_events, EVENTS), EVENTS)
        .filter(F.col("event_type") == "Incident")
        .withColumns({"incident": F.lit(True), "at": F.col("start_timestamp_utc")})
        .select("incident", "event_id", "team_id", "product_id", "at")
        .dropna(subset=["team_id", "at"])
    )


def _extract_readings(raw_usage: DataFrame) -> DataFrame:
    return typed_usage(raw_usage).select(
        F.lit(False).alias("incident"),
        "pool_id",
        "team_id",
        "product_id",
        F.col("timestamp_utc").alias("at"),
        F.col("availability_pct").alias("min_availability_pct"),
        F.col("p95_latency_ms").alias("max_latency_ms"),
    )


def _worst_case_aggregates() -> list[Column]:
    return [
        F.min("min_availability_pct").alias("min_availability_pct"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    ]


def _aggregate_by_timestamp(matches: DataFrame) -> DataFrame:
    return matches.groupBy("event_id", "pool_id", "at").agg(*_worst_case_aggregates())


def _join_incidents_to_readings(
    incident_source_df: DataFrame, reading_source_df: DataFrame
) -> DataFrame:
    """Join on team and hour to reduce skew from busy teams and limit each incident to the hours in its window."""
    window_start = F.col("at") - BEFORE_START
    window_end = F.col("at") + AFTER_START
    incidents = incident_source_df.filter("incident").select(
        "event_id",
        "team_id",
        F.col("product_id").alias("hit_product"),
        window_start.alias("first"),
        window_end.alias("last"),
        F.explode(F.sequence(hour_number(window_start), hour_number(window_end))).alias(
            "hour"
        ),
    )
    readings = (
        reading_source_df.filter(F.col("pool_id").isNotNull())
        .drop("event_id")
        .withColumn("hour", hour_number("at"))
    )
    same_product = F.col("hit_product").isNull() | (
        F.col("hit_product") == F.col("product_id")
    )
    in_window = F.col("at").between(F.col("first"), F.col("last"))
    return readings.join(incidents, ["team_id", "hour"]).filter(
        same_product & in_window
    )


def incident_telemetry_job(
    raw_usage: TableStream, raw_events: TableStream, output: OutputFolder
) -> StreamJob:
    """Build a job that tracks the pools reporting around each incident, with their worst availability and latency.

    Both streams are appended to one stored table. New rows from each side are then joined with all rows from the
    other side within the time window, so matches do not depend on arrival order.
    """
    stream = raw_events.map(_extract_incidents).union(raw_usage.map(_extract_readings))
    history_table = StoredTable(
        output.path_of("incidents_and_readings"), stream.like, "at", by="day"
    )
    matches = StoredTable(
        output.path_of("matches"), _aggregate_by_timestamp(stream.like), "at", by="day"
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        history_table.append(batch, batch_id)
        new_df = history_table.read_last_update()
        event_time = F.col("at")
        lookup_dates = new_df.select(
            F.explode(
                F.sequence(
                    F.to_date(event_time - AFTER_START),
                    F.to_date(event_time + AFTER_START),
                )
            ).alias("at")
        )
        candidates_df = history_table.read(history_table.periods_of(lookup_dates))
        new_matches = _aggregate_by_timestamp(
            union_by_name(
                [
                    _join_incidents_to_readings(new_df, candidates_df),
                    _join_incidents_to_readings(candidates_df, new_df),
                ]
            )
        )
        matches.merge(materialize(new_matches), _aggregate_by_timestamp, batch_id)

    def read_result() -> DataFrame:
        return (
            matches.read()
            .groupBy("event_id", "pool_id")
            .agg(F.count("*").alias("readings"), *_worst_case_aggregates())
        )

    return StreamJob(output, stream, apply_batch, read_result)
