"""Incremental updates to the cleaned usage table and its monthly summary as telemetry files arrive.

Both cleaning rules only compare rows with the same timestamp, and re-cleaning a cleaned table with new rows is
equivalent to a full rebuild. Each increment therefore reads only the affected months and is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.convert import prepare_table
from rackledger.cleaning.feed import malformed_lines, parse_feed, get_valid_rows
from rackledger.cleaning.usage import clean_usage_parts
from rackledger.fleet import Fleet, prepare_usage_for_analysis
from rackledger.functions.numeric import total
from rackledger.operators.joins import with_totals
from rackledger.operators.reshape import union_by_name
from rackledger.schema import USAGE
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.stored_table import StoredTable
from rackledger.sources.workspace import materialize, scratch_scope
from rackledger.usage.utilization import monthly_summary


def open_usage_table(output: OutputFolder, fleet: Fleet) -> StoredTable:
    """Open the stored cleaned usage table. The fleet's usage data is read only for the initial load."""
    table = StoredTable(output.path_of(USAGE.name), fleet.typed(USAGE), "timestamp_utc")
    if table.version == 0:
        table.replace([], fleet.clean_usage_parts)
    return table


def _assign_increments(deliveries: DataFrame, increments: int) -> DataFrame:
    """Assign each delivery an ``increment`` by splitting the arrival time range into equal-width buckets."""
    arrival = F.unix_seconds("received_at")
    with_range = with_totals(
        deliveries,
        [],
        first=F.min(arrival),
        seconds=F.max(arrival) - F.min(arrival) + 1,
    )
    increment = F.floor((arrival - F.col("first")) * increments / F.col("seconds"))
    return with_range.select(*deliveries.columns, increment.alias("increment"))


@scratch_scope()
def merge_deliveries(
    table: StoredTable, feed: DataFrame, output: OutputFolder, increments: int = 3
) -> None:
    """Merge unapplied deliveries, oldest first, and quarantine their malformed lines.

    A delivery is marked as applied after its rows are committed, so a failure between the two steps only repeats an
    idempotent merge. Its line count is recorded too, so a delivery that has since grown is merged again.
    """
    deliveries = feed.groupBy("delivery_id").agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("lines")
    )
    applied = StoredTable(
        output.path_of("applied_deliveries"), deliveries, "received_at"
    )
    unapplied = deliveries.join(applied.read(), ["delivery_id", "lines"], "left_anti")
    pending = materialize(_assign_increments(unapplied, increments))
    pending_increments = sorted(
        row.increment for row in pending.select("increment").distinct().collect()
    )
    if not pending_increments:
        return

    parsed = materialize(
        parse_feed(feed.join(pending.drop("received_at"), "delivery_id"))
    )
    malformed = malformed_lines(parsed)
    StoredTable(output.path_of("quarantine"), malformed, "received_at").merge(
        malformed, lambda df: df.distinct()
    )
    for increment in pending_increments:
        in_increment = F.col("increment") == increment
        table.merge(
            prepare_table(get_valid_rows(parsed.filter(in_increment)), USAGE),
            clean_usage_parts,
        )
        applied.append(pending.filter(in_increment))


def refresh_summary(table: StoredTable, output: OutputFolder) -> StoredTable:
    """Refresh the stored monthly summary from the usage table, rewriting only the months that changed."""

    def summarize(cleaned: DataFrame) -> DataFrame:
        return monthly_summary(prepare_usage_for_analysis(cleaned))

    summary = StoredTable(
        output.path_of("monthly_usage"), summarize(table.read([])), "usage_month"
    )
    summary.refresh_from(table, summarize)
    return summary


def build_restatement(summary: StoredTable) -> DataFrame:
    """Compare the first and current versions of the monthly summary, per month and team."""
    keys = ["usage_month", "team_id"]
    aggregations = {"rows": total, "active_hours": total, "utilization": F.max}
    snapshots = {"before": summary.read_version(1), "after": summary.read()}
    combined = union_by_name(
        df.withColumnsRenamed({name: f"{name}_{suffix}" for name in aggregations})
        for suffix, df in snapshots.items()
    )
    return combined.groupBy(*keys).agg(
        *(
            agg_fn(f"{name}_{suffix}").alias(f"{name}_{suffix}")
            for name, agg_fn in aggregations.items()
            for suffix in snapshots
        )
    )
