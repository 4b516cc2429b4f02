"""Read and write UTF-8 CSV with a header row (RFC 4180). Values are preserved, and only empty strings become null.

Spark's built-in reader either can't preserve line breaks inside values, or assumes that a file's first line ending
is used throughout and silently merges rows that end differently. External files are therefore read as lines, which
can be split across any number of tasks, and quoted multiline records are reassembled afterwards.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rackledger.errors import HeaderError, MalformedCsvError
from rackledger.functions.csv import parse_csv_fields, strip_byte_order_mark
from rackledger.schema import USAGE
from rackledger.sources.workspace import materialize

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files aren't splittable, so keep each one small.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_MAX_EXCERPT_CHARS = 200
_BLOCK_KEYS = ["file", "block"]


def write_csv(frame: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of CSV files, each with a header. The usage table, by far the largest, is gzipped."""
    is_usage = path.rstrip("/").rpartition("/")[2] == f"{USAGE.name}.csv"
    writer = frame.write.options(**_COMPRESSION_OPTIONS) if is_usage else frame.write
    writer.csv(path, mode=mode, timestampFormat=_TIMESTAMP_FORMAT, **_DIALECT_OPTIONS)


def read_written_csv(
    spark: SparkSession, path: str, types: StructType | Mapping[str, str]
) -> DataFrame:
    """Read the output of ``write_csv``, given its schema or the types of its non-string columns."""
    if not isinstance(types, StructType):
        types = ", ".join(
            f"`{name}` {types.get(name, 'string')}"
            for name in spark.read.csv(path, **_DIALECT_OPTIONS).columns
        )
    return spark.read.csv(
        path,
        schema=types,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        **_DIALECT_OPTIONS,
    )


def csv_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file or folder as lines, each with its source ``file`` and its input split's start offset (``block``)."""
    metadata_columns = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("block")
    return reader.text(path, lineSep="\n").select(
        *metadata_columns, F.col("value").alias("text")
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _merge_multiline_records(lines: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Reassemble multiline records by concatenating the lines from an opening quote to its closing quote.

    Only blocks containing such lines are shuffled, so a single quoted line break doesn't shuffle the whole table.
    """
    toggles = F.col("toggles")
    prior_toggles = F.col("before")
    prior_block_toggles = (
        F.sum(toggles).over(Window.partitionBy("file").orderBy("block")) - toggles
    )
    multiline_blocks = block_stats.withColumn("before", prior_block_toggles).filter(
        (toggles > 0) | (prior_toggles % 2 == 1)
    )
    multiline_blocks = multiline_blocks.select(*_BLOCK_KEYS, prior_toggles)

    prior_line_toggles = (
        F.sum(toggles).over(Window.partitionBy(_BLOCK_KEYS).orderBy("line")) - toggles
    )
    annotated_lines = lines.join(multiline_blocks, _BLOCK_KEYS).withColumn(
        "before", prior_toggles + prior_line_toggles
    )
    single_line_key = F.when(
        (toggles == 0) & (prior_toggles % 2 == 0), F.struct("block", "line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    merged = annotated_lines.groupBy(
        "file", F.shiftright(prior_toggles, 1), single_line_key
    )
    merged = merged.agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    return (
        lines.join(multiline_blocks, _BLOCK_KEYS, "left_anti")
        .select("file", "text")
        .unionByName(merged.select("file", "text"))
    )


def _header_fields(text: Column) -> Column:
    return parse_csv_fields(strip_byte_order_mark(_strip_carriage_return(text)))


def _read_first_header(lines: DataFrame) -> list[str]:
    header_row = (
        lines.filter(F.col("block") == 0).select(_header_fields(F.col("text"))).first()
    )
    if (
        not header_row
        or not header_row[0]
        or any("\r" in name for name in header_row[0])
    ):
        raise HeaderError("a CSV table has no readable header")
    return header_row[0]


def _summarize_blocks(lines: DataFrame, is_header: Column) -> DataFrame:
    """Return, per block, whether it starts with the header and how many of its lines open or close a quote."""
    aggregations = F.min_by(is_header, "line").alias("headed"), F.sum("toggles").alias(
        "toggles"
    )
    return materialize(lines.groupBy(_BLOCK_KEYS).agg(*aggregations))


def _has_quoted_line_breaks(block_stats: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether any quoted value spans lines. Raise if a file doesn't start with the header or has an unclosed quote."""
    file_stats = block_stats.groupBy("file").agg(
        F.min_by("headed", "block").alias("headed"), F.sum("toggles").alias("toggles")
    )
    bad_header_file, unclosed_quote_file, toggle_count = file_stats.agg(
        F.min(F.when(~F.col("headed"), F.col("file"))),
        F.min(F.when(F.col("toggles") % 2 == 1, F.col("file"))),
        F.sum("toggles"),
    ).first()
    if bad_header_file:
        raise HeaderError(
            f"{bad_header_file} doesn't begin with the header {','.join(columns)}"
        )
    if unclosed_quote_file:
        raise MalformedCsvError(
            f"{unclosed_quote_file} has a quote that is never closed"
        )
    return bool(toggle_count)


def parse_csv(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse ``csv_lines`` output once into a scratch table of strings. Every file's header must match ``columns``.

    LF and CRLF line endings may be mixed. Blank lines and repeated headers are skipped. An unclosed or stray
    quote, or a wrong field count, raises an error, so rows are never silently dropped or corrupted.
    """
    columns, text, fields = (
        list(columns or _read_first_header(lines)),
        F.col("text"),
        F.col("fields"),
    )
    lines = lines.withColumns(
        {
            "line": F.monotonically_increasing_id(),
            "toggles": F.when(
                text.contains('"'), F.regexp_count(text, F.lit('"')) % 2
            ).otherwise(0),
        }
    )
    is_header = text.contains(columns[0].replace('"', '""')) & _header_fields(
        text
    ).eqNullSafe(F.lit(columns))
    block_stats = _summarize_blocks(lines, is_header)
    records = (
        _merge_multiline_records(lines, block_stats)
        if _has_quoted_line_breaks(block_stats, columns)
        else lines
    )

    error = F.when(
        ~F.array_size(fields).eqNullSafe(len(columns)),
        F.struct("file", F.left(text, F.lit(_MAX_EXCERPT_CHARS))),
    )
    values = [
        F.nullif(F.get(fields, position), F.lit("")).alias(name)
        for position, name in enumerate(columns)
    ]
    rows = records.filter(~text.isin("", "\r") & ~is_header).withColumn(
        "fields", parse_csv_fields(_strip_carriage_return(text))
    )
    parsed = materialize(rows.select(*values, error.alias("_fault")))

    error_count, example = parsed.agg(F.count("_fault"), F.min("_fault")).first()
    if error_count:
        message = f"{error_count} record(s) are badly quoted or don't have {len(columns)} fields"
        raise MalformedCsvError(f"{message}, such as in {example[0]}: {example[1]!r}")
    return parsed.drop("_fault")


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file or folder with all columns as strings. See ``parse_csv``."""
    return parse_csv(csv_lines(spark.read, path), columns)
