"""Strict parsers for string columns. Invalid input returns null rather than 0 or an error.

Spark's casts are lenient: they accept '12d' as a number and '2025-08' as a date. Each parser therefore
validates the format first and relies on the cast for numeric conversion and calendar validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackledger.functions.text import WHITE_SPACE, empty_to_null
from rackledger.schema import ColumnKind

# Fast path: nearly every value matches one of these two patterns and needs no range check after the cast.
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,15}+\z"
_SHORT_DECIMAL_PATTERN = r"\A[0-9.]{1,30}+\z"
# Restricted to these characters, the cast accepts only a sign, digits, a decimal point and an exponent.
_NUMERIC_CHARS_PATTERN = r"\A[0-9eE.+ -]++\z"
_INTEGER_LIMIT = 1e15

_MONTH_PATTERN = r"(?!0000)\d{4}-\d\d"
_DATE_PATTERN = rf"{_MONTH_PATTERN}-\d\d"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?"
)


def to_number(column: str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    text = F.col(column)
    value = text.try_cast("double")
    is_finite = text.rlike(_NUMERIC_CHARS_PATTERN) & (F.abs(value) < float("inf"))
    return F.when(text.rlike(_SHORT_DECIMAL_PATTERN), value).when(is_finite, value)


def to_integer(column: str) -> Column:
    """Parse an integer, such as '8' or '8.0', that is small enough to represent exactly as a double."""
    text = F.col(column)
    value = text.try_cast("double")
    is_int = (
        text.rlike(_NUMERIC_CHARS_PATTERN)
        & (F.abs(value) < _INTEGER_LIMIT)
        & (value % 1 == 0)
    )
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_int, value.try_cast("bigint")
    )


def to_day(column: str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    text = F.col(column)
    return F.when(text.rlike(rf"\A *+{_DATE_PATTERN} *+\z"), text.try_cast("date"))


def to_month(column: str) -> Column:
    """Parse a valid month in exact YYYY-MM format and return its first day."""
    text = F.col(column)
    return F.when(text.rlike(rf"\A{_MONTH_PATTERN}\z"), text.try_cast("date"))


def to_instant(column: str) -> Column:
    """Parse an ISO 8601 timestamp with at least second precision. Defaults to the session time zone (UTC)."""
    text = F.col(column)
    # Strip 'Z': it matches the session time zone, and the zone lookup is the most expensive part of the cast.
    return F.when(
        text.rlike(rf"\A *+{_TIMESTAMP_PATTERN} *+\z"),
        F.replace(text, F.lit("Z")).try_cast("timestamp"),
    )


def to_boolean(column: str) -> Column:
    """Parse 'true' or 'false', ignoring case and surrounding whitespace."""
    normalized = F.lower(F.btrim(column, F.lit(WHITE_SPACE)))
    return F.when(normalized == "true", True).when(normalized == "false", False)


_PARSERS_BY_KIND = {
    ColumnKind.ID: empty_to_null,
    ColumnKind.TEXT: empty_to_null,
    ColumnKind.INTEGER: to_integer,
    ColumnKind.NUMBER: to_number,
    ColumnKind.DATE: to_day,
    ColumnKind.INSTANT: to_instant,
    ColumnKind.BOOLEAN: to_boolean,
}


def read_as(column: str, kind: ColumnKind) -> Column:
    """Parse a string column according to its ``kind`` in the data dictionary."""
    return _PARSERS_BY_KIND[kind](column)
