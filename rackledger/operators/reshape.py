"""Reshape between wide and long formats to compute multiple metrics in a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Parts(NamedTuple):
    """A table split into the majority of rows that need no shuffle (``settled``) and the remainder (``rest``)."""

    settled: DataFrame
    rest: DataFrame

    def select(self, *columns: Column | str) -> "Parts":
        return Parts(self.settled.select(*columns), self.rest.select(*columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a ``select`` expression that explodes each row into one per mapping. Values are columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def explode_scenarios(factors: Mapping[str, float]) -> Column:
    """Return a ``select`` expression that explodes each row into one per ``scenario``, with its ``factor``."""
    return explode_rows(
        {"scenario": name, "factor": float(factor)} for name, factor in factors.items()
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literals without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(explode_rows(rows))


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the same columns as ``df``, which may be streaming."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return df.sparkSession.range(1).select(null_cols).filter(F.lit(False))


def measure(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    by: Sequence[Column | str] = (),
    name: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Compute named aggregates in one pass, and return one row per group and aggregate."""
    wide_df = df.groupBy(*by).agg(
        *(aggregate.alias(label) for label, aggregate in aggregates.items())
    )
    return wide_df.unpivot(wide_df.columns[: len(by)], list(aggregates), name, value)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend constant string columns to ``df``."""
    return df.select(*(F.lit(text).alias(name) for name, text in labels.items()), "*")
