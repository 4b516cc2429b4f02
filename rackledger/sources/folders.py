"""Write Parquet partitioned by day or month, avoiding unnecessary shuffles and excessive small files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.operators.reshape import Parts, union_by_name
from rackledger.session import temporary_settings

_MAX_FILES_PER_PARTITION = 4
_MIN_ROWS_PER_FILE = 5000
# A task falls back to sorting by the partition column only when it needs more open files than this.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def _needs_repartition(df: DataFrame, partition_col: str) -> bool:
    """Return whether writing with the current partitioning would produce too many small files."""
    rows_per_file = (
        df.select(F.spark_partition_id().alias("task"), partition_col)
        .groupBy("task", partition_col)
        .count()
    )
    num_files, num_partitions, num_rows = rows_per_file.agg(
        F.count("*"), F.count_distinct(partition_col), F.sum("count")
    ).first()
    return (
        num_files > _MAX_FILES_PER_PARTITION * num_partitions
        and num_rows < _MIN_ROWS_PER_FILE * num_files
    )


def write_partitioned(
    rows: DataFrame | Parts, path: str, partition_col: str, partition_expr: Column
) -> None:
    """Overwrite ``path`` with Parquet partitioned by ``partition_col``, which is computed from ``partition_expr``.

    Rows are rebalanced by the partition column first; otherwise every task would write a file to every partition.
    ``Parts.settled`` rows skip this shuffle unless writing them as they are would produce too many small files.
    """
    settled, to_rebalance = rows if isinstance(rows, Parts) else (None, rows)
    unshuffled = []
    to_rebalance = to_rebalance.withColumn(partition_col, partition_expr)
    if settled is not None:
        settled = settled.withColumn(partition_col, partition_expr)
        if _needs_repartition(settled, partition_col):
            to_rebalance = to_rebalance.unionByName(settled)
        else:
            unshuffled.append(settled)
    output_df = union_by_name(
        [*unshuffled, to_rebalance.hint("rebalance", partition_col)]
    )
    # Snappy, Spark's default, barely compresses the record ids that make up most of a usage table's size.
    codec = output_df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", "zstd"
    )
    with temporary_settings(
        output_df.sparkSession, _CONCURRENT_WRITER_CONF if unshuffled else {}
    ):
        output_df.write.parquet(
            path, mode="overwrite", partitionBy=partition_col, compression=codec
        )
