"""Data profiling: table schemas, row counts and value distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.numeric import safe_divide, total
from rackledger.functions.parsing import to_day, to_instant, to_integer
from rackledger.functions.text import is_blank
from rackledger.operators.reshape import (
    explode_rows,
    with_labels,
    literal_rows,
    union_by_name,
)
from rackledger.operators.running import exact_quantile, with_running_counts
from rackledger.schema import NUMERIC_KINDS, ColumnKind, Table

PREVIEW_ROWS = 10

_COLUMN_KEYS = ["table_name", "column_name"]
_BREAKDOWNS = {
    "team": ["team_id"],
    "gpu_model": ["gpu_model"],
    "procurement_workload": ["procurement_model", "workload_type"],
}


def get_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return the position and declared type of each column in a table."""
    columns = [
        {
            "table_name": table.name,
            "column_name": column,
            "position": position,
            "declared_type": kind.declared_type,
        }
        for position, (column, kind) in enumerate(table.kinds.items(), start=1)
    ]
    return literal_rows(df.sparkSession, columns)


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows in key order, so the result is deterministic regardless of storage layout."""
    return df.orderBy(*(F.asc_nulls_last(column) for column in df.columns)).limit(
        num_rows
    )


def count_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    return union_by_name(
        with_labels(df.agg(F.count("*").alias("row_count")), table_name=table.name)
        for table, df in tables.items()
    )


def _profile_table_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    unpivot_exprs = [
        {"position": position, "value": F.when(~is_blank(column), F.col(column))}
        for position, column in enumerate(table.columns, start=1)
    ]
    value_counts = (
        raw_df.select(explode_rows(unpivot_exprs)).groupBy("position", "value").count()
    )

    def has_kind(kind: ColumnKind):
        return F.col("position").isin(
            [table.columns.index(column) + 1 for column in table.columns_of(kind)]
        )

    timestamp = F.when(has_kind(ColumnKind.INSTANT), to_instant("value")).when(
        has_kind(ColumnKind.DATE), to_day("value").cast("timestamp")
    )
    stats = value_counts.groupBy("position").agg(
        total("count").alias("row_count"),
        total("count", F.col("value").isNull()).alias("blank_rows"),
        safe_divide(total("count", F.col("value").isNull()), total("count")).alias(
            "blank_rate"
        ),
        F.count("value").alias("distinct_values"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
    )
    profile = get_declared_columns(raw_df, table).join(stats, "position", "left")
    return profile.fillna(0, ["row_count", "blank_rows", "distinct_values"]).select(
        *_COLUMN_KEYS, "position", "declared_type", *stats.columns[1:]
    )


def profile_columns(raw: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute the blank count, distinct raw value count and time range of each column.

    Each table is scanned once, and each distinct value in a column is parsed once.
    """
    return union_by_name(_profile_table_columns(df, table) for table, df in raw.items())


def summarize_fleet(inventory: DataFrame) -> DataFrame:
    """Count raw inventory rows and GPUs overall, by team, by GPU model, and by procurement model and workload."""
    with_gpu_counts = inventory.withColumn("gpus", to_integer("gpu_count"))
    aggs = [
        F.count("*").alias("resource_pool_count"),
        F.sum("gpus").alias("total_gpu_count"),
    ]
    breakdowns = union_by_name(
        with_labels(with_gpu_counts.groupBy(*columns).agg(*aggs), breakdown=name)
        for name, columns in {**_BREAKDOWNS, "total": []}.items()
    )
    dimensions = [column for columns in _BREAKDOWNS.values() for column in columns]
    return breakdowns.select(
        "breakdown", *dimensions, "resource_pool_count", "total_gpu_count"
    )


def describe_numeric_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric column of typed tables.

    Columns are aggregated into histograms and ranked in parallel, because Spark's exact ``percentile`` would
    hold all distinct values of a column in one task's memory.
    """
    numeric_columns = [
        (table, column)
        for table in tables
        for column in table.columns_of(*NUMERIC_KINDS)
    ]
    unpivoted = union_by_name(
        df.select(
            explode_rows(
                {"column": index, "value": F.col(column).cast("double")}
                for index, (source_table, column) in enumerate(numeric_columns)
                if source_table is table
            )
        )
        for table, df in tables.items()
    )
    histogram = (
        unpivoted.filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count("*").alias("rows"))
    )

    value, count = F.col("value"), F.col("rows")
    stats = (
        with_running_counts(
            histogram.withColumn("sum", value * count),
            ["column"],
            ["value"],
            ["rows", "sum"],
        )
        .withColumn("mean", F.col("sum_total") / F.col("rows_total"))
        .groupBy("column")
        .agg(
            F.sum(count).alias("value_count"),
            F.max("mean").alias("mean"),
            F.sqrt(
                F.try_divide(
                    F.sum(count * F.pow(value - F.col("mean"), 2)), F.sum(count) - 1
                )
            ).alias("std_dev"),
            F.min(value).alias("minimum"),
            *(
                exact_quantile("value", "rows", percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            F.max(value).alias("maximum"),
        )
    )
    column_metadata = [
        {"column": index, "table_name": table.name, "column_name": column}
        for index, (table, column) in enumerate(numeric_columns)
    ]
    all_columns = literal_rows(unpivoted.sparkSession, column_metadata)
    return (
        all_columns.join(stats, "column", "left")
        .drop("column")
        .fillna(0, "value_count")
    )
