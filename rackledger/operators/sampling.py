"""Deterministic, fixed-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackledger.functions.text import hash_row
from rackledger.operators.joins import join_null_safe
from rackledger.session import temporary_settings
from rackledger.sources.workspace import materialize

_HASH_RANGE = 2**53


def _exponential_interarrival_time(seed: int, copy_index: Column) -> Column:
    """Return the gap between this copy of a row and the previous one, given exponential arrival times."""
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), "_content", copy_index), F.lit(_HASH_RANGE)) + 1
    ) / _HASH_RANGE
    return -F.log(uniform) / (F.col("_copies") - copy_index)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, and add ``stratum_rows`` and each row's ``weight``.

    Each row gets an arrival time from its content hash and the earliest are selected, regardless of row order or
    partitioning. Duplicates must be sampled independently, so their times are generated as order statistics, of
    which only the first ``size`` are needed. Only hashes are shuffled; the selected rows are joined back afterwards.
    """
    keys = [*strata, "_content"]
    hashed_df = df.withColumn("_content", hash_row(*df.columns))
    copy_index = F.col("_copy")
    arrival_time = F.aggregate(
        F.sequence(F.lit(0), copy_index),
        F.lit(0.0),
        lambda acc, index: acc + _exponential_interarrival_time(seed, index),
    )
    selected_counts = (
        hashed_df.groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(size)) - 1)),
        )
        .withColumn(
            "_time",
            F.when(
                copy_index == 0, _exponential_interarrival_time(seed, copy_index)
            ).otherwise(arrival_time),
        )
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*strata).orderBy("_time", "_content", copy_index)
            ),
        )
        .filter(F.col("_place") <= size)
        .groupBy(*keys)
        .agg(F.count("*").alias("_drawn"))
    )
    # Up to this threshold, Spark applies the rank limit before the shuffle, so no task sorts an entire stratum.
    window_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(max(size, 1000))
    }
    with temporary_settings(df.sparkSession, window_limit_conf):
        selected_df = materialize(selected_counts)
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    sampled_copies = F.explode(F.sequence(F.lit(1), "_drawn"))
    sample_df = (
        join_null_safe(hashed_df, selected_df, keys)
        .distinct()
        .withColumn("_copy", sampled_copies)
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return join_null_safe(sample_df, stratum_sizes, strata).select(
        *df.columns, "stratum_rows", weight.alias("weight")
    )
