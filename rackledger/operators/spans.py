"""Merge adjacent or overlapping intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: object,
    *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, returning one row per merged span.

    All spans for a key are processed in one task. Pre-aggregate to one per hour or day to bound the partition size.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    merge_cutoff = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        spans.withColumn("_opens_run", F.col(start_col) > merge_cutoff)
        .withColumn("_run", F.count_if("_opens_run").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates
        )
        .drop("_run")
    )
