"""Telemetry feed health metrics: counts of malformed and late-arriving lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.feed import malformed_lines, parse_feed
from rackledger.functions.dates import MICROS_PER_HOUR
from rackledger.functions.parsing import to_instant
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.stored_table import StoredTable
from rackledger.sources.workspace import materialize
from rackledger.streaming.jobs import StreamJob, TableStream

LATE_AFTER_HOURS = 24

_COUNT_COLUMNS = (
    "total_lines",
    "ok_lines",
    "malformed_lines",
    "undated_lines",
    "late_lines",
)


def _aggregate_by_delivery(lines: DataFrame) -> DataFrame:
    status = F.col("status")
    delay = F.col("delay_hours")
    return lines.groupBy(
        F.date_trunc("hour", "received_at").alias("received_hour"), "delivery_id"
    ).agg(
        F.count("*").alias("total_lines"),
        F.count_if(status == "ok").alias("ok_lines"),
        F.count_if(status == "malformed").alias("malformed_lines"),
        F.count_if((status == "ok") & delay.isNull()).alias("undated_lines"),
        F.count_if(delay > LATE_AFTER_HOURS).alias("late_lines"),
        F.max(delay).alias("max_delay_hours"),
    )


def _aggregate_by_hour(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("received_hour").agg(
        F.count_distinct("delivery_id").alias("deliveries"),
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        F.max("max_delay_hours").alias("max_delay_hours"),
    )


def _classify_lines(feed: DataFrame) -> DataFrame:
    delay = (
        F.unix_micros("received_at") - F.unix_micros(to_instant("timestamp_utc"))
    ) / MICROS_PER_HOUR
    malformed_text = F.when(F.col("status") == "malformed", F.col("line_text"))
    classified = parse_feed(feed).withColumns(
        {"delay_hours": delay, "line_text": malformed_text}
    )
    return classified.select(*feed.columns, "status", "delay_hours")


def feed_health_job(feed: TableStream, output: OutputFolder) -> StreamJob:
    """Maintain hourly feed health metrics and a quarantine table of malformed lines.

    Metrics are also stored per delivery, so a delivery that spans several batches is counted only once.
    """
    stream = feed.map(_classify_lines)
    empty_deliveries = _aggregate_by_delivery(stream.like)
    quarantine = StoredTable(
        output.path_of("quarantine"),
        malformed_lines(stream.like),
        "received_at",
        by="day",
    )
    deliveries = StoredTable(
        output.path_of("deliveries"), empty_deliveries, "received_hour", by="day"
    )
    hourly_health = StoredTable(
        output.path_of("hourly_health"),
        _aggregate_by_hour(empty_deliveries),
        "received_hour",
        by="day",
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch)
        quarantine.append(malformed_lines(lines), batch_id)
        deliveries.append(_aggregate_by_delivery(lines), batch_id)
        hourly_health.refresh_from(deliveries, _aggregate_by_hour)

    return StreamJob(output, stream, apply_batch, hourly_health.read)
