"""Deduplicate lines across documents.

Only line hashes are shuffled to find duplicates. They are range-partitioned evenly and sorted by hash, document and
position, so a line that makes up a third of the corpus is spread over a third of the tasks. Each task streams through
its partition, and the result is one compressed bitmap of kept lines per document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rackledger.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
)
from rackledger.llm.runtime import shuffle_hash_join, prepare_session, stage, staged
from rackledger.llm.texts import iter_chunks

_KEY_COLUMNS = ["key_high", "key_low"]
# The text hash (version) distinguishes rows that have the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_LINE_SCHEMA = "key_high long, key_low long, doc_id long, version long, position int"
_BLOCK_BITS = 6


def _select_with_document_keys(
    documents: DataFrame, *columns: Column | str
) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), *columns
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Compute a 128-bit hash for each line whose normalized key has at least ``min_chars`` code points."""

    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
        )

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_chunks(batch["text"]):
                keys = [line.strip() for line in b"\n".join(texts).lower().split(b"\n")]
                line_counts = np.array([text.count(b"\n") + 1 for text in texts])
                eligible_indices = np.flatnonzero(
                    np.fromiter(map(meets_min_length, keys), bool)
                )
                high, low = (
                    np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8")
                    .reshape(-1, 2)[eligible_indices]
                    .T
                )
                document_keys = (
                    batch[row_slice]
                    .select(_DOCUMENT_KEYS)
                    .take(
                        offsets_to_row_indices(counts_to_offsets(line_counts))[
                            eligible_indices
                        ]
                    )
                )
                positions = concat_ranges(np.zeros_like(line_counts), line_counts)[
                    eligible_indices
                ].astype(np.int32)
                yield pa.record_batch(
                    [high, low, *document_keys.columns, positions],
                    [*_KEY_COLUMNS, *_DOCUMENT_KEYS, "position"],
                )

    return _select_with_document_keys(documents, "text").mapInArrow(
        hash_lines, _LINE_SCHEMA
    )


def _dense_ranks(offsets: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of the sorted values within each run."""
    global_ranks = np.cumsum(run_start_mask(*values))
    return global_ranks - global_ranks[offsets[offsets_to_row_indices(offsets)]] + 1


def _scan_sorted_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from a sorted partition, plus ``pending`` lines whose key may span batches.

    Only a batch's first and last keys can span batches, and only lines from their first ``min_documents`` documents in
    the partition are left unresolved.
    """
    last_key, num_completed_documents = None, 0
    for batch in batches:
        key_arrays = [batch[name].to_numpy() for name in _KEY_COLUMNS]
        doc_id = batch["doc_id"]
        doc_id_arrays = [
            doc_id.is_null().to_numpy(zero_copy_only=False),
            doc_id.fill_null(0).to_numpy(),
        ]
        occurrence_arrays = [batch[name].to_numpy() for name in ("version", "position")]
        offsets = run_offsets(*key_arrays)
        run_ids = offsets_to_row_indices(offsets)

        document_rank = _dense_ranks(offsets, *doc_id_arrays)
        occurrence_rank = _dense_ranks(offsets, *doc_id_arrays, *occurrence_arrays)
        if last_key == [column[0] for column in key_arrays]:
            document_rank[run_ids == 0] += num_completed_documents
        last_key = [column[-1] for column in key_arrays]
        num_completed_documents = document_rank[-1] - 1

        is_duplicate = document_rank[offsets[1:] - 1][run_ids] >= min_documents
        is_retained = keep_first & (document_rank == 1) & (occurrence_rank == 1)
        is_pending = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            document_rank <= min_documents
        )
        yield batch.append_column("pending", pa.array(is_pending)).filter(
            is_pending | is_duplicate & ~is_retained
        )


def _resolve_pending_lines(
    pending_lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the pending lines to drop. A key reaches ``min_documents`` if and only if its pending lines do."""
    key_window = Window.partitionBy(*_KEY_COLUMNS)
    ranked_lines = pending_lines.withColumns(
        {
            "document_rank": F.dense_rank().over(key_window.orderBy("doc_id")),
            "place_rank": F.dense_rank().over(
                key_window.orderBy(*_DOCUMENT_KEYS, "position")
            ),
        }
    )
    lines_with_counts = ranked_lines.withColumn(
        "documents", F.max("document_rank").over(key_window)
    )
    return lines_with_counts.filter(
        (F.col("documents") >= min_documents) & (F.col("place_rank") > int(keep_first))
    )


def _block_index(position: Column) -> Column:
    return F.shiftright(position, _BLOCK_BITS)


@staged
def keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Build a ``keep`` bitmap for each ``doc_id`` and ``version`` (the text hash) that has lines to drop.

    Texts are split on line feeds. A line's key is the line stripped of surrounding ASCII whitespace, with A to Z
    lowercased. If a key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, all
    its occurrences are dropped. With ``keep_first``, the first occurrence in the document with the minimum id is kept.
    Rows with the same id, including null, count as one document.

    A bitmap maps the index of each 64-line block to its bits, and omits blocks with no dropped lines.
    """
    prepare_session(documents.sparkSession)
    sort_columns = [*_KEY_COLUMNS, *_DOCUMENT_KEYS, "position"]
    sorted_lines = (
        stage(_hash_lines(documents, min_chars))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    scan_partition = partial(
        _scan_sorted_lines, min_documents=min_documents, keep_first=keep_first
    )
    drop_candidates = stage(
        sorted_lines.mapInArrow(scan_partition, f"{_LINE_SCHEMA}, pending boolean")
    )
    resolved_lines = _resolve_pending_lines(
        drop_candidates.filter("pending"), min_documents, keep_first
    )
    dropped_lines = drop_candidates.filter("NOT pending").unionByName(
        resolved_lines.select(drop_candidates.columns)
    )

    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % 64
    )
    blocks = dropped_lines.repartition(*_DOCUMENT_KEYS).groupBy(
        *_DOCUMENT_KEYS, _block_index(F.col("position")).alias("block")
    )
    return (
        blocks.agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep")
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to its kept lines, and add ``n_lines`` (before filtering) and ``n_dropped``.

    A null or empty text counts as one empty line and is left unchanged. A text with all lines dropped becomes empty.
    Other columns pass through, except that existing ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    joined = shuffle_hash_join(
        _select_with_document_keys(documents, F.struct("*").alias("document")),
        bitmaps,
        _DOCUMENT_KEYS,
        "left",
    )
    text = F.col("document.text")
    keep_bitmap = F.col("keep")
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def is_kept(_: Column, position: Column) -> Column:
        return F.coalesce(
            F.bit_get(
                F.try_element_at(keep_bitmap, _block_index(position)), position % 64
            )
            == 1,
            F.lit(True),
        )

    filtered_text = F.when(keep_bitmap.isNull(), text).otherwise(
        F.array_join(F.filter(lines, is_kept), "\n")
    )
    n_dropped = F.aggregate(
        F.map_values(keep_bitmap),
        F.lit(0),
        lambda acc, bits: acc + 64 - F.bit_count(bits),
    )
    return joined.select(
        F.col("document").withField("text", filtered_text).alias("document"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
    ).select("document.*", "n_lines", "n_dropped")
