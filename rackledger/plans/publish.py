"""Publish a validated, cleaned Parquet layer, routing invalid rows to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import POOL_KEY
from rackledger.cleaning.usage import BUSINESS_KEY, has_business_key, trace_rules
from rackledger.cleaning.validation import contested_usage_keys, find_violations, review
from rackledger.fleet import Fleet
from rackledger.functions.dates import month_label
from rackledger.functions.numeric import total
from rackledger.operators.reshape import Parts, with_labels, union_by_name
from rackledger.schema import BILLING, EVENTS, INVENTORY, SLA, USAGE, Table
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.tables import has_table, writing_cleaned_layer
from rackledger.sources.workspace import run_concurrently, materialize, scratch_scope

PUBLISHED = "published"


def _usage_dispositions(usage: DataFrame) -> Parts:
    passthrough, traced = trace_rules(usage)
    passthrough = passthrough.withColumn(
        "disposition", F.when(has_business_key(), PUBLISHED).otherwise("no_key")
    )
    distinct_rows = materialize(traced)
    duplicate_keys = materialize(
        contested_usage_keys(distinct_rows.filter(~F.col("superseded")))
    )
    disposition = (
        F.when(F.col("superseded"), "removed")
        .when(~has_business_key(), "no_key")
        .when(F.col("count") > 1, "duplicate_key")
        .otherwise(PUBLISHED)
    )
    first_occurrences = distinct_rows.join(
        duplicate_keys, list(BUSINESS_KEY), "left"
    ).withColumns({"copies": F.lit(1), "disposition": disposition})
    exact_duplicates = distinct_rows.filter(F.col("copies") > 1).withColumns(
        {"copies": F.col("copies") - 1, "disposition": F.lit("removed")}
    )
    return Parts(
        passthrough, union_by_name([first_occurrences, exact_duplicates])
    ).select(*usage.columns, "copies", "disposition")


def _billing_dispositions(billing: DataFrame, pool_records: DataFrame) -> DataFrame:
    disposition = (
        F.when(F.col("attributed_team_id").isNull(), "unattributed")
        .when(
            F.col(POOL_KEY).isNotNull() & F.col("inventory_rows").isNull(),
            "unknown_pool",
        )
        .otherwise(PUBLISHED)
    )
    joined = billing.join(
        pool_records.select(POOL_KEY, "inventory_rows"), POOL_KEY, "left"
    )
    return joined.select(
        *billing.columns, F.lit(1).alias("copies"), disposition.alias("disposition")
    )


def _inventory_dispositions(inventory: DataFrame, pool_records: DataFrame) -> DataFrame:
    canonical = pool_records.select(inventory.columns)
    by_disposition = {
        PUBLISHED: canonical,
        "not_record": inventory.exceptAll(canonical),
    }
    return union_by_name(
        df.withColumns({"copies": F.lit(1), "disposition": F.lit(name)})
        for name, df in by_disposition.items()
    )


def _count_dispositions(table: Table, written: DataFrame) -> DataFrame:
    cost = total("net_cost_usd") if table is BILLING else F.lit(None).cast("double")
    counts = written.groupBy("disposition").agg(
        F.sum("copies").alias("row_count"), cost.alias("net_cost_usd")
    )
    return with_labels(counts, table_name=table.name)


@scratch_scope()
def publish_layer(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the cleaned layer and its quarantine, and return row counts by table and disposition.

    The counts come from the written output and account for every raw row. Each quarantined row has a
    ``disposition`` and the number of raw rows it represents (``copies``). SLA rules and events are also
    published if present in the input, so that every analysis can run on the layer.
    """
    output = OutputFolder(spark, output_dir)
    quarantine_folder = output.child("quarantine")
    for folder in (output, quarantine_folder):
        folder.require_apart_from(input_dir)
    fleet = Fleet.open(spark, input_dir)
    usage = _usage_dispositions(fleet.typed(USAGE))
    classified = {
        USAGE: union_by_name(usage),
        BILLING: _billing_dispositions(fleet.clean_billing, fleet.pool_records),
        INVENTORY: _inventory_dispositions(fleet.typed(INVENTORY), fleet.pool_records),
    }
    is_valid = F.col("disposition") == PUBLISHED
    layer = {
        table: df.filter(is_valid).drop("copies", "disposition")
        for table, df in classified.items()
    }
    if has_table(spark, input_dir, SLA.name):
        layer[SLA] = fleet.typed(SLA)
    if has_table(spark, input_dir, EVENTS.name):
        layer[EVENTS] = fleet.clean_events
    review(find_violations(layer[USAGE], layer[BILLING], layer[INVENTORY]), strict=True)

    def publish_table(table: Table) -> DataFrame:
        if table is USAGE:
            valid_parts = Parts(*(part.filter(is_valid) for part in usage)).select(
                *layer[USAGE].columns
            )
            return output.parquet_in_folders(
                table.name, valid_parts, "usage_month", month_label("timestamp_utc")
            )
        return output.parquet(table.name, layer[table])

    def write_quarantine(table: Table) -> DataFrame:
        return quarantine_folder.parquet(
            table.name, classified[table].filter(~is_valid)
        )

    with writing_cleaned_layer(spark, output.path):
        published = dict(zip(layer, run_concurrently(spark, publish_table, layer)))
        quarantined = dict(
            zip(classified, run_concurrently(spark, write_quarantine, classified))
        )

    published_metadata = {"copies": F.lit(1), "disposition": F.lit(PUBLISHED)}
    written = {
        table: union_by_name(
            [published[table].withColumns(published_metadata), quarantined[table]]
        )
        for table in classified
    }
    return union_by_name(
        _count_dispositions(table, df) for table, df in written.items()
    )
