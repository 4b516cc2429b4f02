"""Entry points that run a streaming job over all available data. Pass the same ``output_dir`` again to resume."""

from pyspark.sql import DataFrame, SparkSession

from rackledger.fleet import Fleet
from rackledger.schema import BILLING, EVENTS, FEED_NAME, FEED_SCHEMA, USAGE, Table
from rackledger.sources.outputs import OutputFolder
from rackledger.streaming import billing, feed, incidents, telemetry
from rackledger.streaming.jobs import read_stream

BATCHES = 3


def _read_table_stream(
    output: OutputFolder, data_dir: str, table: Table, batches: int
) -> DataFrame:
    return read_stream(output, data_dir, table.name, table.text_schema, batches)


def stream_clean_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the cleaned usage table, updated incrementally as retries and revisions arrive."""
    output = OutputFolder.at(spark, output_dir, "clean-usage-stream")
    return telemetry.clean_usage_job(
        _read_table_stream(output, data_dir, USAGE, batches), output
    ).catch_up()


def stream_rolling_utilization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return each team's GPU usage over 24-hour windows that slide every six hours."""
    output = OutputFolder.at(spark, output_dir, "utilization-stream")
    return telemetry.rolling_utilization_job(
        _read_table_stream(output, data_dir, USAGE, batches), output
    ).catch_up()


def stream_sla_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return one alert for each pool, hour and metric that breaches the applicable SLA rule."""
    output = OutputFolder.at(spark, output_dir, "alert-stream")
    fleet = Fleet.open(spark, data_dir)
    usage = _read_table_stream(output, data_dir, USAGE, batches)
    return telemetry.sla_alerts_job(usage, fleet.pools, fleet.rules, output).catch_up()


def stream_saturation_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the sessions in which a pool ran at 90% utilization or more."""
    output = OutputFolder.at(spark, output_dir, "saturation-stream")
    return telemetry.saturation_sessions_job(
        _read_table_stream(output, data_dir, USAGE, batches), output
    ).catch_up()


def stream_incident_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the pools that reported around each incident, with their worst availability and latency."""
    output = OutputFolder.at(spark, output_dir, "incident-stream")
    usage, events = (
        _read_table_stream(output, data_dir, table, batches)
        for table in (USAGE, EVENTS)
    )
    return incidents.incident_telemetry_job(usage, events, output).catch_up()


def stream_ledger_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return each team's totals per invoice month, updated as billing lines and late adjustments arrive."""
    output = OutputFolder.at(spark, output_dir, "ledger-stream")
    billing_lines = _read_table_stream(output, data_dir, BILLING, batches)
    return billing.ledger_totals_job(
        billing_lines, Fleet.open(spark, data_dir).pool_records, output
    ).catch_up()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return hourly counts of delivered, malformed and late telemetry lines. Malformed lines are quarantined."""
    output = OutputFolder.at(spark, output_dir, "feed-stream")
    return feed.feed_health_job(
        read_stream(output, data_dir, FEED_NAME, FEED_SCHEMA, batches), output
    ).catch_up()
