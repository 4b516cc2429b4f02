"""Read tables as streams and run micro-batch jobs over them."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rackledger.errors import DataError
from rackledger.operators.reshape import empty_like, union_by_name
from rackledger.session import configure
from rackledger.sources import files
from rackledger.sources.csv import csv_lines, parse_csv, read_csv
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.stored_table import Transform
from rackledger.sources.tables import locate_tables, require_raw_folder
from rackledger.sources.workspace import scratch_scope

MAX_BATCH_BYTES = 8 << 30

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TableStream:
    """A stream with the schema of ``like``. If ``arrives`` holds text lines, ``decode`` parses each batch into rows."""

    arrives: DataFrame
    like: DataFrame
    decode: Transform | None = None

    def rows(self, batch: DataFrame) -> DataFrame:
        return self.decode(batch) if self.decode else batch

    def map(self, transform: Transform) -> "TableStream":
        """Apply a row-wise transform, directly on the streaming DataFrame if possible so Spark can prune the scan."""
        if self.decode:
            return TableStream(
                self.arrives,
                transform(self.like),
                lambda batch: transform(self.decode(batch)),
            )
        return TableStream(transform(self.arrives), transform(self.like))

    def union(self, other: "TableStream") -> "TableStream":
        sides = {"left": self, "right": other}

        def decode(batch: DataFrame) -> DataFrame:
            return union_by_name(
                side.rows(batch.dropna(subset=name).select(f"{name}.*"))
                for name, side in sides.items()
            )

        combined_df = union_by_name(
            side.arrives.select(F.struct("*").alias(name))
            for name, side in sides.items()
        )
        return TableStream(combined_df, union_by_name([self.like, other.like]), decode)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: an input stream, a micro-batch handler and a reader for the result table."""

    output: OutputFolder
    stream: TableStream
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        writer = self.stream.arrives.writeStream.foreachBatch(self._run_batch)
        return (
            writer.option("checkpointLocation", self.output.path_of("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(self.stream.rows(batch), batch_id)


@scratch_scope()
def _split_into_parts(path: str, like: DataFrame, folder: str, batches: int) -> None:
    """Copy a single file into part files that stream in row order, sized to give each core one file per batch."""
    spark = like.sparkSession
    marker_path = files.join(folder, "_SOURCE")
    current_summary = json.dumps(files.get_path_summary(spark, path))
    saved_summary = files.read_text(spark, marker_path)
    if saved_summary == current_summary:
        return
    if saved_summary:
        raise DataError(
            f"{path} has changed since the stream began; deliver new rows as further files in a folder"
        )
    is_csv = path.endswith(".csv")
    source_df = (
        read_csv(spark, path, like.columns)
        if is_csv
        else spark.read.schema(like.schema).parquet(path)
    )
    rows_per_file = math.ceil(
        source_df.count() / (batches * spark.sparkContext.defaultParallelism)
    )
    source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder, mode="overwrite"
    )
    files.set_mtimes_in_name_order(spark, folder)
    files.write_text(spark, marker_path, current_summary)


def read_stream(
    output: OutputFolder,
    data_dir: str,
    name: str,
    schema: str,
    batches: int,
    max_bytes: int = MAX_BATCH_BYTES,
) -> TableStream:
    """Stream a raw table in micro-batches of at most ``max_bytes``; a small table takes about ``batches`` of them.

    A directory is monitored in place. A single-file table is split into part files under ``output`` and must not
    change afterwards.
    """
    spark = configure(output.spark)
    require_raw_folder(spark, data_dir)
    (path,) = locate_tables(spark, data_dir, [name])
    template_df = empty_like(spark.read.schema(schema).parquet())
    if not files.is_folder(spark, path):
        parts_dir = output.child("arrivals").path_of(f"{name}.parquet")
        _split_into_parts(path, template_df, parts_dir, batches)
        path = parts_dir

    summary = files.get_path_summary(spark, path)
    # Add half a file of headroom so small differences in file size do not cause an extra batch.
    bytes_per_batch = math.ceil(
        summary.size * (1 / batches + 0.5 / max(summary.files, 1))
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=min(bytes_per_batch or max_bytes, max_bytes),
        maxFileAge=_MAX_FILE_AGE,
    )
    if path.endswith(".csv"):
        return TableStream(
            csv_lines(reader, path),
            template_df,
            lambda lines: parse_csv(lines, template_df.columns),
        )
    return TableStream(reader.schema(schema).parquet(path), template_df)
