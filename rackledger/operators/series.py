"""Time series of monthly or daily totals, stored as one array per series. Array length is bounded by the date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rackledger.functions.dates import month_number
from rackledger.operators.joins import with_scalars


def preceding_months_window(
    keys: Sequence[str], month_col: str, months: int = 1
) -> WindowSpec:
    """Return a window over the preceding calendar months. Unlike ``lag``, it doesn't skip missing months."""
    return (
        Window.partitionBy(*keys)
        .orderBy(month_number(month_col))
        .rangeBetween(-months, -1)
    )


def period_range(totals: DataFrame) -> DataFrame:
    """Return a single row with the ``first_period`` and ``last_period`` across all series."""
    return totals.agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )


def densify_series(
    totals: DataFrame, keys: Sequence[str], value_cols: Sequence[str], bounds: DataFrame
) -> DataFrame:
    """Collect rows per key and integer ``period`` into one array per key and value column, filling gaps with 0.

    The single-row ``bounds`` provides ``last_period`` and optionally ``first_period``, which otherwise defaults to
    each series' earliest period. A row with a null period keeps its key in the output but contributes no value.
    """
    period = F.col("period")
    period_maps = [
        F.map_from_entries(
            F.collect_list(F.when(period.isNotNull(), F.struct(period, column)))
        ).alias(column)
        for column in value_cols
    ]
    first_period_aggs = (
        []
        if "first_period" in bounds.columns
        else [F.min(period).alias("first_period")]
    )
    sparse_df = with_scalars(
        totals.groupBy(*keys).agg(*period_maps, *first_period_aggs), bounds
    )

    def fill_gaps(column: str) -> Column:
        all_periods = F.sequence("first_period", "last_period")
        return F.transform(
            all_periods, lambda p: F.coalesce(F.try_element_at(column, p), F.lit(0.0))
        )

    return sparse_df.withColumns(
        {column: fill_gaps(column) for column in value_cols}
    ).filter(F.col("last_period").isNotNull())


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def fit_line(values: Column) -> Column:
    """Fit a least-squares line to an array's values at x = 1 to n, with zero slope if n is 1. See ``evaluate_line``."""
    n = F.size(values).cast("double")
    x_mean = (n + 1) / 2
    ss_xx = n * (n * n - 1) / 12
    ss_xy = array_sum(
        F.transform(values, lambda value, index: (index + 1 - x_mean) * value)
    )
    return F.struct(
        n.alias("n"),
        x_mean.alias("centre"),
        ss_xx.alias("spread"),
        (array_sum(values) / n).alias("mean"),
        F.coalesce(F.try_divide(ss_xy, ss_xx), F.lit(0.0)).alias("slope"),
    )


def evaluate_line(line: Column, x: Column) -> Column:
    return line["mean"] + line["slope"] * (x - line["centre"])


def extrapolate_line(line: Column, horizon: Column) -> Column:
    """Extrapolate ``horizon`` periods past the last one, clamped at 0 because cost and demand can't be negative."""
    return F.greatest(evaluate_line(line, line["n"] + horizon), F.lit(0.0))


def prediction_standard_error(values: Column, line: Column, horizon: Column) -> Column:
    """Return the standard error of a new observation ``horizon`` periods after the last one."""
    ss_residual = array_sum(
        F.transform(
            values,
            lambda value, index: F.pow(value - evaluate_line(line, index + 1), 2),
        )
    )
    extrapolation_term = F.try_divide(
        F.pow(line["n"] + horizon - line["centre"], 2), line["spread"]
    )
    variance = ss_residual / F.greatest(line["n"] - 2, F.lit(1.0))
    return F.sqrt(
        variance * (1 + 1 / line["n"] + F.coalesce(extrapolation_term, F.lit(0.0)))
    )
