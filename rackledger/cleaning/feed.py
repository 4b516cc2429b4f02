"""Parsing of the raw telemetry feed, which consists of CSV lines that may be malformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.csv import parse_csv_fields, strip_byte_order_mark
from rackledger.functions.text import is_blank
from rackledger.schema import USAGE


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add each line's ``status`` (blank, malformed, header or ok) and, for ok lines, its fields as raw strings."""
    status = (
        F.when(is_blank("line"), "blank")
        .when(~F.array_size("fields").eqNullSafe(len(USAGE.columns)), "malformed")
        .when(F.get("fields", 0) == USAGE.key, "header")
        .otherwise("ok")
    )

    def get_field(index: int) -> Column:
        field = F.get("fields", index)
        return F.when((F.col("status") == "ok") & (field != ""), field)

    return (
        feed.withColumn("line", strip_byte_order_mark(F.col("line_text")))
        .withColumn("fields", parse_csv_fields(F.col("line")))
        .withColumn("status", status)
        .select(
            *feed.columns,
            "status",
            *(get_field(index).alias(name) for index, name in enumerate(USAGE.columns))
        )
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed lines in the raw usage schema."""
    return parsed.filter(F.col("status") == "ok").select(USAGE.columns)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text, for quarantine."""
    return parsed.filter(F.col("status") == "malformed").select(
        "line_id", "delivery_id", "received_at", "line_text"
    )
