"""Running counts, and the exact quantiles built on them, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackledger.operators.joins import join_null_safe
from rackledger.sources.workspace import materialize


def with_running_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add the group total (``_total``) and the sum over preceding rows (``_before``) for each of ``count_cols``.

    ``order_cols`` must be unique within a group. Rows are range-partitioned into roughly equal sizes, so a skewed
    group spans many tasks. Each partition computes a local prefix sum, offset by the totals of earlier partitions.
    """
    # Range bounds are sampled. Materialize so that both consumers, and any retries, see the same partition ids.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *keys,
            "_range",
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"{name}_before")
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )

    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + (F.sum(name).over(running_window) - F.col(name))
        for name in count_cols
    }
    return (
        join_null_safe(partitioned_df, offsets, [*keys, "_range"], "left")
        .withColumns(prefix_sums)
        .drop("_range")
    )


def exact_quantile(value_col: str, count_col: str, quantile: float) -> Column:
    """Return an aggregate that computes a linearly interpolated quantile from a histogram with running counts."""
    preceding_count = F.col(f"{count_col}_before")
    position = quantile * (F.col(f"{count_col}_total") - 1)

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                (preceding_count <= rank) & (rank < preceding_count + F.col(count_col)),
                F.col(value_col),
            )
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
