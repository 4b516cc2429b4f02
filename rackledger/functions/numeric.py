"""Null-aware arithmetic that skips missing values rather than treating them as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for the floating-point error left by offsetting charges and credits, far below any real amount.
_EPSILON = 1e-9
# Dollar or hour differences below this threshold are reported as zero.
NEGLIGIBLE_THRESHOLD = 0.0001


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(_to_column(value) > 0, _to_column(value))


def finite_or_null(value: Column | str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), _to_column(value))


def zero_if_negligible(value: Column) -> Column:
    """Replace values whose magnitude is below ``NEGLIGIBLE_THRESHOLD`` with 0, preserving nulls."""
    return F.when(F.abs(value) < NEGLIGIBLE_THRESHOLD, 0.0).otherwise(value)


def clamp_non_negative(value: Column | str) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(_to_column(value) < 0, 0).otherwise(_to_column(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is null or within ``_EPSILON`` of zero."""
    return F.when(F.abs(denominator) > _EPSILON, F.try_divide(numerator, denominator))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    return safe_divide(_to_column(numerator) * 100.0, denominator)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a group's values over the rows matching ``where``, returning 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(value if where is None else F.when(where, _to_column(value)))
    )


def weighted_mean(value: str, weight: str) -> Column:
    """Compute a group's weighted mean over the rows with a non-null value and a positive weight."""
    valid_weight = F.when(
        F.col(value).isNotNull(), positive_or_null(weight).cast("double")
    )
    return F.try_divide(F.sum(F.col(value) * valid_weight), F.sum(valid_weight))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct non-null value. Much cheaper than a distinct count."""
    return F.coalesce(F.min(value) != F.max(value), F.lit(False))
