"""Spark runtime support for the corpus operators: shipping code to workers and staging intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Sequence
from functools import cache, wraps
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rackledger.operators.joins import join_null_safe
from rackledger.session import configure, set_defaults, temporary_settings
from rackledger.sources import files
from rackledger.sources.workspace import (
    materialize,
    materialize_and_cleanup,
    shared_folder,
)

# Spark sizes batches by row count, and each row here is a whole document.
_BATCH_SIZE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks emit per-batch sums. If a retry after executor loss changes batch boundaries, rerun all downstream tasks.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


@cache
def _ship_package(spark: SparkSession, context: SparkContext) -> None:
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = files.TemporaryFolder(spark, shared_folder(spark)).path
    path = files.join(folder, f"{package.name}-{folder.rpartition('-')[2]}.zip")
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(files.canonical(spark, path))


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure a session for operators that run Python UDFs, and ship this package to its workers once."""
    set_defaults(configure(spark), _BATCH_SIZE_CONF)
    _ship_package(spark, spark.sparkContext)
    return spark


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared folder and immediately clean up its upstream shuffle files."""
    with temporary_settings(df.sparkSession, _STAGING_CONF):
        return materialize(df)


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to ``stage`` its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        with temporary_settings(df.sparkSession, _STAGING_CONF):
            return materialize_and_cleanup(
                df.sparkSession, lambda: operator(df, *args, **kwargs)
            )

    return wrapper


def shuffle_hash_join(
    documents: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join documents to a narrow table with one row per document, using a null-safe shuffle hash join.

    This avoids sorting the texts or broadcasting a table that grows with the corpus, however well its files compress.
    """
    return join_null_safe(documents, lookup.hint("shuffle_hash"), join_keys, how)


def choose_num_partitions(
    spark: SparkSession, total_items: int | None, items_per_partition: int
) -> int:
    """Return a partition count targeting ``items_per_partition`` items each, with at least two partitions per core."""
    return max(
        2 * spark.sparkContext.defaultParallelism,
        -(-(total_items or 0) // items_per_partition),
    )
