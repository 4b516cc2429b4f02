"""Blank value checks, ID normalization and row hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NORMALIZED_ID_PATTERN = r"\A[A-Z0-9-]++\z"


def empty_to_null(column: str) -> Column:
    """Convert empty strings, which the sources use for missing values, to null."""
    return F.when(F.col(column) != "", F.col(column))


def is_blank(column: str) -> Column:
    """Check whether the value is null, empty or only spaces. Never returns null."""
    return F.col(column).isNull() | (F.trim(column) == "")


def normalize_id(column: str, strip: str = WHITE_SPACE) -> Column:
    """Normalize an ID: trim ``strip`` characters, uppercase and replace '_' with '-'. Return null if empty."""
    text = F.col(column)
    stripped = F.btrim(text, F.lit(strip))
    # Map 'i' first so that executors with a Turkish locale don't uppercase it to a dotted capital I.
    normalized = F.upper(F.translate(stripped, "_i", "-I"))
    return F.when(text.rlike(_NORMALIZED_ID_PATTERN), text).when(
        stripped != "", normalized
    )


def audit_id(column: str) -> Column:
    """Normalize an ID for the audit, trimming only ASCII spaces so that other whitespace stays detectable."""
    return normalize_id(column, strip=" ")


def hash_row(*columns: Column | str) -> Column:
    """Compute a 64-bit hash of a row's values. Spark's hash skips nulls, so null flags are hashed as well."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))
