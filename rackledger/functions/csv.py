"""Strict CSV record parsing. Spark's from_csv tolerates stray quotes and extra fields, which must be detected."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with embedded quotes escaped by doubling, or contains no quotes.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv_fields(record: Column) -> Column:
    """Return a record's fields, or null if its quoting is malformed. Most records have no quotes and are just split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    parsed_fields = F.when(
        record.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(F.split(record, ","))
