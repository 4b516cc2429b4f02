"""Document fingerprints for paragraph-level diffs between versions, without access to the original text.

A fingerprint is a Base64-encoded invertible Bloom lookup table of a document's paragraphs. To compare two, both are
folded to a few cells (enough for a small edit) and subtracted. The width doubles whenever decoding fails.

Each line is a paragraph. Some documents have lost their line breaks, so any edit would change their only paragraph.
Long lines are therefore split by content-defined chunking, whose boundaries are unaffected by edits elsewhere.
"""

import base64
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from rackledger.llm.bloom_tables import CELL_WORDS, ROWS, Keys, Tables
from rackledger.llm.runtime import prepare_session
from rackledger.llm.texts import as_bytes, iter_chunks, hash_spans

# Base64 encodes three bytes as four characters.
_CELL_CHARS = 8 * CELL_WORDS * 4 // 3

_LONG_LINE_BYTES = 512
# A boundary has the minimum rank within this radius, so chunks are about twice this long. Must be a power of two.
_BOUNDARY_RADIUS = 128
_RANKED_BYTES = 8


def _find_chunk_boundaries(
    buffer: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Find local rank minima in the given lines. Prefer word starts, then character starts; break ties by hash."""
    data = np.frombuffer(buffer, np.uint8)
    positions = concat_ranges(starts, lengths)
    lookahead = np.ndarray(
        len(buffer), "<u8", buffer + bytes(_RANKED_BYTES), strides=(1,)
    )
    split_penalty = (data[positions - 1] != ord(" ")).astype(np.uint32) + (
        data[positions] >> 6 == 0b10
    )
    ranks = split_penalty << 30 | (lookahead[positions] * GOLDEN_RATIO_64 >> 34).astype(
        np.uint32
    )

    minima, radius = ranks, 1
    while radius < _BOUNDARY_RADIUS:
        minima = np.minimum(minima[:-radius], minima[radius:])
        radius = 2 * radius
    center = ranks[radius:-radius]
    boundaries = positions[
        radius
        + np.flatnonzero(
            (center < minima[: -radius - 1]) & (center <= minima[radius + 1 :])
        )
    ]

    line_indices = np.searchsorted(starts, boundaries, "right") - 1
    offset_in_line = boundaries - starts[line_indices]
    return boundaries[
        (offset_in_line >= radius)
        & (offset_in_line + radius + _RANKED_BYTES <= lengths[line_indices])
    ]


def compute_paragraph_keys(texts: list[bytes]) -> Keys:
    """Compute each paragraph's digest and byte length, including any newline. Repeats in a text get unique digests."""
    buffer = b"\n".join([*texts, b""])
    line_ends = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord("\n")) + 1
    sizes = np.diff(line_ends, prepend=0)
    is_long = sizes > _LONG_LINE_BYTES
    ends = np.union1d(
        line_ends,
        _find_chunk_boundaries(buffer, (line_ends - sizes)[is_long], sizes[is_long]),
    )
    lengths = np.diff(ends, prepend=0)
    doc_indices = (
        np.searchsorted(counts_to_offsets([len(text) + 1 for text in texts]), ends) - 1
    )
    hashes = hash_spans(buffer, ends - lengths, lengths)

    order = np.lexsort([hashes, doc_indices])
    offsets = run_offsets(doc_indices[order], hashes[order])
    hashes[order] += (
        np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)]
    ).view(np.uint64) * GOLDEN_RATIO_64
    return Keys(doc_indices, mix64(hashes), lengths, np.ones_like(lengths))


def _serialize_tables(tables: Tables) -> list[bytes]:
    encoded = base64.b64encode(tables.cells.T.astype("<u8").tobytes())
    bounds = (tables.offsets * _CELL_CHARS).tolist()
    return [encoded[start:end] for start, end in pairwise(bounds)]


def _deserialize_tables(encoded: list[bytes]) -> Tables:
    widths, remainders = np.divmod(
        np.fromiter(map(len, encoded), np.int64), ROWS * _CELL_CHARS
    )
    if remainders.any() or (np.bitwise_count(widths) != 1).any():
        raise ValueError("a fingerprint is damaged")
    return Tables(
        widths,
        np.frombuffer(base64.b64decode(b"".join(encoded)), "<u8")
        .reshape(-1, CELL_WORDS)
        .T.copy(),
    )


def _diff_fingerprints(old: Tables, new: Tables) -> pa.StructArray:
    keys = old.minus(new)
    keys = keys.take(np.lexsort([keys.digest.view(np.int64), keys.table]))
    digests, lengths = {}, {}
    for name, sign in {"removed": 1, "added": -1}.items():
        side = keys.take(keys.sign == sign)
        offsets = counts_to_offsets(np.bincount(side.table, minlength=len(old.widths)))
        digests[name], lengths[name] = list_array(
            side.digest.view(np.int64), offsets
        ), row_sums(side.length, offsets)
    old_length = row_sums((old.cells[1] >> 32).view(np.int64), old.offsets) // ROWS
    similarity = (old_length - lengths["removed"]) / (old_length + lengths["added"])
    return pa.StructArray.from_arrays(
        [pa.array(similarity), *digests.values()], ["likeness", *digests]
    )


def fingerprint(text: Column | str) -> Column:
    """Fingerprint a document, using about 80 characters per paragraph. Null or empty text is one empty paragraph."""
    prepare_session(SparkSession.active())

    @F.arrow_udf("string")
    def sketch(column: pa.Array) -> pa.Array:
        batches = (
            Tables.smallest_for(compute_paragraph_keys(texts))
            for _, texts in iter_chunks(column)
        )
        return pa.array(
            [encoded for tables in batches for encoded in _serialize_tables(tables)],
            pa.string(),
        )

    return sketch(text)


def split_paragraphs(text: Column | str) -> Column:
    """Split a document into ordered paragraphs, each with its ``text`` and the ``digest`` reported by ``changes``."""
    prepare_session(SparkSession.active())

    @F.arrow_udf("array<struct<digest: long, text: string>>")
    def split(column: pa.Array) -> pa.Array:
        texts = as_bytes(column)
        keys = compute_paragraph_keys(texts)
        buffer = b"\n".join(texts)
        paragraphs = [
            buffer[start:end].removesuffix(b"\n")
            for start, end in pairwise(counts_to_offsets(keys.length).tolist())
        ]
        fields = [
            pa.array(keys.digest.view(np.int64)),
            pa.array(paragraphs, pa.string()),
        ]
        return list_array(
            pa.StructArray.from_arrays(fields, ["digest", "text"]),
            run_offsets(keys.table),
        )

    return split(text)


def changes(old: Column | str, new: Column | str) -> Column:
    """Diff two fingerprints into a struct of ``likeness`` and the ``removed`` and ``added`` paragraph digests.

    ``likeness`` is the Jaccard similarity weighted by paragraph length, so it is 1 for documents with the same
    paragraphs in any order. The result is null if either fingerprint is null.
    """
    prepare_session(SparkSession.active())

    @F.arrow_udf("likeness double, removed array<long>, added array<long>")
    def compare(old_values: pa.Array, new_values: pa.Array) -> pa.Array:
        both_valid = np.array(old_values.is_valid()) & np.array(new_values.is_valid())
        diffs = _diff_fingerprints(
            *(
                _deserialize_tables(as_bytes(side.filter(both_valid)))
                for side in (old_values, new_values)
            )
        )
        return diffs.take(pa.array(np.cumsum(both_valid) - 1, mask=~both_valid))

    return compare(old, new)


def compare_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changes for each ``doc_id`` present in both corpus snapshots. Only fingerprints are shuffled.

    Rows are deduplicated by ID, keeping the minimum fingerprint. Null IDs never match; other columns are ignored.
    """

    def fingerprint_snapshot(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.select("doc_id", fingerprint("text").alias(alias))
            .groupBy("doc_id")
            .agg(F.min(alias).alias(alias))
        )

    joined_df = fingerprint_snapshot(old_df, "old").join(
        fingerprint_snapshot(new_df, "new"), "doc_id"
    )
    return joined_df.select("doc_id", changes("old", "new").alias("changes")).select(
        "doc_id", "changes.*"
    )
