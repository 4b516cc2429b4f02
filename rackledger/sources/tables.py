"""Locate and read the tables in a data folder.

A table is ``<name>.parquet`` or ``<name>.csv``, either a single file or a folder of files. A data folder holds
either raw string-typed tables or a cleaned layer, which is identified by a status file.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rackledger.errors import DataError, HeaderError
from rackledger.schema import FEED_NAME, FEED_SCHEMA, Table
from rackledger.session import configure
from rackledger.sources import files
from rackledger.sources.csv import read_csv, read_written_csv, write_csv
from rackledger.sources.workspace import run_concurrently, scratch_folder

_STATUS_FILE = "_CLEANED_LAYER"
_WRITING, _COMPLETE = "writing", "complete"


def _find_table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    candidates = (
        files.join(folder, f"{name}.{suffix}") for suffix in ("parquet", "csv")
    )
    return next((path for path in candidates if files.exists(spark, path)), None)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return _find_table_path(spark, folder, name) is not None


def locate_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> list[str]:
    """Return the paths of the named tables, or raise a single error listing all missing tables."""
    paths = [_find_table_path(spark, folder, name) for name in names]
    missing = [f"{name}.csv" for name, path in zip(names, paths) if path is None]
    if missing:
        raise FileNotFoundError(
            f"{folder} lacks {', '.join(missing)} (or the same as .parquet)"
        )
    return paths


def read_raw(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a source table as strings, so schema inference can't mask invalid values. CSV is parsed eagerly."""
    (path,) = locate_tables(spark, folder, [table.name])
    if path.endswith(".csv"):
        return read_csv(spark, path)
    return spark.read.schema(table.text_schema).parquet(path)


def read_cleaned(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a cleaned layer with the types it was written with."""
    (path,) = locate_tables(spark, folder, [table.name])
    if path.endswith(".csv"):
        return read_written_csv(
            spark,
            path,
            {
                column: column_type.spark_type
                for column, column_type in table.kinds.items()
            },
        )
    return spark.read.parquet(path).drop("usage_month")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the telemetry feed."""
    return (
        configure(spark)
        .read.schema(FEED_SCHEMA)
        .parquet(files.join(folder, f"{FEED_NAME}.parquet"))
    )


def require_declared_header(df: DataFrame, table: Table) -> None:
    if df.columns != table.columns:
        raise HeaderError(
            f"{table.name} has the columns {df.columns}, but {table.columns} are declared"
        )


def as_csv_folder(spark: SparkSession, folder: str, tables: Sequence[Table]) -> str:
    """Return ``folder`` if the raw tables are all CSV; otherwise export them as CSV and return the scratch folder."""
    require_raw_folder(spark, folder)
    paths = locate_tables(configure(spark), folder, [table.name for table in tables])
    if all(path.endswith(".csv") for path in paths):
        return folder
    export_folder = scratch_folder(spark)

    def export_table(table: Table) -> None:
        write_csv(
            read_raw(spark, folder, table),
            files.join(export_folder, f"{table.name}.csv"),
        )

    run_concurrently(spark, export_table, tables)
    return export_folder


def has_cleaned_layer(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a fully written cleaned layer."""
    return files.read_text(spark, files.join(folder, _STATUS_FILE)) == _COMPLETE


def require_raw_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains a complete or partial cleaned layer, so it isn't read as raw input."""
    status = files.read_text(spark, files.join(folder, _STATUS_FILE))
    if status == _COMPLETE:
        raise DataError(
            f"{folder} holds a cleaned layer, and this job needs the raw tables"
        )
    if status is not None:
        raise DataError(
            f"{folder} holds a half-written cleaned layer; run the cleaning job again"
        )


@contextmanager
def writing_cleaned_layer(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark the layer as in progress, then as complete if the block exits without an error."""
    status_path = files.join(folder, _STATUS_FILE)
    files.write_text(spark, status_path, _WRITING)
    yield
    files.write_text(spark, status_path, _COMPLETE)
