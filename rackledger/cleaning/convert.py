"""Table-level type conversion and id normalization, driven by the data dictionary.

Rules for missing columns are skipped, and undeclared columns pass through unchanged.
"""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame

from rackledger.functions.parsing import read_as
from rackledger.functions.text import normalize_id
from rackledger.schema import ColumnKind, Table


def normalized(column: str) -> str:
    """Return the name of the column that holds an id's normalized form."""
    return f"{column}_normalized"


# Cached per SparkContext: every query uses these expressions, and building one takes dozens of JVM calls.
@cache
def _build_cached_expression(
    context: SparkContext, build: Callable[..., Column], *arguments: object
) -> Column:
    return build(*arguments)


def convert_types(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast each column to its declared type. Unparseable and empty values become null."""
    context = raw_df.sparkSession.sparkContext
    declared_columns = [column for column in raw_df.columns if column in table.kinds]
    return raw_df.withColumns(
        {
            column: _build_cached_expression(
                context, read_as, column, table.kinds[column]
            )
            for column in declared_columns
        }
    )


def add_normalized_ids(df: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_normalized`` for each id column present in the DataFrame."""
    context = df.sparkSession.sparkContext
    existing_columns = [column for column in id_columns if column in df.columns]
    return df.withColumns(
        {
            normalized(column): _build_cached_expression(context, normalize_id, column)
            for column in existing_columns
        }
    )


def prepare_table(raw_df: DataFrame, table: Table) -> DataFrame:
    """Add normalized ids and cast columns to their declared types, preserving all rows."""
    return convert_types(
        add_normalized_ids(raw_df, table.columns_of(ColumnKind.ID)), table
    )
