"""Entry points for the cleaned tables and cleaning reports."""

from pyspark.sql import DataFrame, SparkSession
from rackledger.cleaning.feed import malformed_lines, parse_feed
from rackledger.fleet import Fleet
from rackledger.schema import INVENTORY, USAGE
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.tables import read_feed


def clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed hourly telemetry with retries deduplicated and original records replaced by their revisions."""
    return Fleet.open(spark, data_dir).clean_usage


def pool_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed inventory, deduplicated to one record per pool."""
    return Fleet.open(spark, data_dir).pool_records


def feed_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse telemetry feed lines into fields and write malformed lines to quarantine."""
    parsed = parse_feed(read_feed(spark, data_dir))
    OutputFolder.at(spark, output_dir, "feed").child("quarantine").parquet(
        "malformed_lines", malformed_lines(parsed)
    )
    return parsed.select("line_id", "delivery_id", "status", *USAGE.columns)
