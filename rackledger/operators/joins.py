"""Join helpers that add lookups and totals without shuffling a skewed key's rows into a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prepare_skew_join_lookup(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregated DataFrame for a join on its grouping ``key`` to potentially skewed data.

    Spark's skew join optimization requires both sides to come directly from a shuffle, but this side would reuse its
    partitioning. Wrapping the key in a no-op expression hides that partitioning from the optimizer.
    """
    return aggregated_df.withColumn(key, F.least(key, key))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``scalars_df`` to every row using a scalar subquery."""
    return df.withColumn("_scalars", scalars_df.select(F.struct("*")).scalar()).select(
        *df.columns, "_scalars.*"
    )


def with_totals(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Add aggregates grouped by ``keys``, or over the whole DataFrame if ``keys`` is empty.

    Uses ``groupBy`` for partial aggregation before the shuffle; a window would sort each group in a single task.
    """
    totals = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return (
        join_null_safe(df, totals, keys, "left") if keys else with_scalars(df, totals)
    )
