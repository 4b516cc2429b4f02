"""Build word shingle sets and find the shingles that each set shares with any other.

A shingle that occurs in only one text is never part of an intersection. Most shingles are unique, so a global count
prunes most of the similarity join's input. Each batch of texts partitions its 64-bit shingle hashes into buckets for
counting, and the shared shingles are then regrouped by batch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from rackledger.llm.arrays import (
    GOLDEN_RATIO_64,
    assign_buckets,
    distinct,
    list_array,
    lookup_sorted,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
    iter_runs,
)
from rackledger.llm.runtime import choose_num_partitions, stage
from rackledger.llm.texts import iter_chunks, split_words

# A token packs a shingle's hash into its low bits and the log2 of its document frequency into its high bits.
HASH_BITS = 58

_SET_ID_DTYPE = np.dtype([("digest", "<u8"), ("size", "<u4")])
_SHINGLES_PER_BUCKET = 1_500_000
_MAX_HOT_SHINGLES = 1 << 20
_MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "batch": pa.int64(), "sent": pa.int32()}
    | dict.fromkeys(["owners", "values", "set_ids"], pa.binary())
)


class ShingleSets(NamedTuple):
    """``members``: each row's doc_id, set_id and n_shingles. ``shared``: a set's set_id, size and shared tokens."""

    members: DataFrame
    shared: DataFrame


class _HotShingles(NamedTuple):
    hashes: np.ndarray
    counts: np.ndarray


def _iter_shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, texts in iter_chunks(column):
        words = split_words(texts)
        # Zero-pad between texts so that a text shorter than the width yields a single shingle of all its words.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
        shingles = padded.copy()
        for shift in range(1, width):
            shingles *= GOLDEN_RATIO_64
            shingles[:-shift] += padded[shift:]
        shingles = mix64(shingles)
        starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
        for start, count in zip(starts.tolist(), np.diff(words.offsets).tolist()):
            doc_shingles = np.sort(
                shingles[start : start + max(count - width + 1, min(count, 1))]
            )
            yield doc_shingles[run_start_mask(doc_shingles)]


def _compute_set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [(xxh3_64_intdigest(shingles.tobytes()), len(shingles)) for shingles in sets],
        _SET_ID_DTYPE,
    )


def _as_bytes(set_ids: np.ndarray) -> np.ndarray:
    return set_ids.view(f"V{_SET_ID_DTYPE.itemsize}")


def _compute_shingle_stats(documents: DataFrame, width: int) -> DataFrame:
    """Compute each row's set id and size. ``recur`` in a batch's first row counts shingles repeated in that batch."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_iter_shingle_sets(batch["text"], width))
            set_ids = _compute_set_ids(sets)
            all_shingles = np.sort(np.concatenate(sets))
            offsets = run_offsets(all_shingles)
            counts = np.diff(offsets)
            repeated = [
                all_shingles[offsets[:-1][counts > 1]].view(np.int64),
                counts[counts > 1],
            ]
            repeated = pa.StructArray.from_arrays(repeated, ["shingle", "rows"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_id": pa.array(_as_bytes(set_ids).tolist(), pa.binary()),
                    "n_shingles": set_ids["size"].astype(np.int64),
                    "recur": list_array(
                        repeated, np.append(0, np.full(len(sets), len(repeated)))
                    ),
                }
            )

    schema = "doc_id long, set_id binary, n_shingles long, recur array<struct<shingle: long, rows: long>>"
    return documents.mapInArrow(compute_batch_stats, schema)


def _find_hot_shingles(shingle_stats: DataFrame, total: int) -> _HotShingles:
    """Collect the shingles whose count exceeds a fixed fraction of ``total``, which bounds the result size."""
    counts = (
        shingle_stats.select(F.inline("recur"))
        .groupBy("shingle")
        .agg(F.sum("rows").alias("rows"))
    )
    hot = counts.where(F.col("rows") > total / _MAX_HOT_SHINGLES).toArrow()
    hashes = hot["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return _HotShingles(hashes[order], hot["rows"].to_numpy()[order])


def _encode_message(owners: np.ndarray, values: np.ndarray) -> dict:
    """Serialize ``values``, and delta-encode and compress ``owners``, their ascending set indices within the batch."""
    deltas = np.diff(owners, prepend=0).astype(np.uint32)
    return {
        "owners": pa.compress(deltas, "zstd", asbytes=True),
        "values": values.tobytes(),
    }


def _decode_owners(parcel: dict) -> np.ndarray:
    deltas = pa.decompress(parcel["owners"], len(parcel["values"]) // 2, "zstd")
    return np.cumsum(np.frombuffer(deltas, np.uint32), dtype=np.int64)


def _partition_shingles(
    column: pa.Array, width: int, num_buckets: int, hot: _HotShingles
) -> list[dict]:
    """Split a batch's shingles into one message per bucket, plus a set manifest. Hot shingles are bucketed by set."""
    sets = list(_iter_shingle_sets(column, width))
    set_ids, unique_idx = np.unique(
        _as_bytes(_compute_set_ids(sets)), return_index=True
    )
    set_ids = set_ids.view(_SET_ID_DTYPE)
    shingles, owners = np.concatenate(
        [sets[i] for i in unique_idx]
    ), offsets_to_row_indices(counts_to_offsets(set_ids["size"]))
    bucket_ids = assign_buckets(
        np.where(lookup_sorted(*hot, shingles), set_ids["digest"][owners], shingles),
        num_buckets,
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    shingles, owners = shingles[order], owners[order]

    batch_id = xxh3_64_intdigest(set_ids.tobytes()) >> 1
    messages = [
        {"bucket": bucket_id, "batch": batch_id}
        | _encode_message(owners[run], shingles[run])
        for bucket_id, run in iter_runs(bucket_ids[order])
    ]
    return [
        *messages,
        {
            "bucket": batch_id % num_buckets,
            "batch": batch_id,
            "set_ids": set_ids.tobytes(),
            "sent": len(messages),
        },
    ]


def _filter_shared_shingles(bucket_rows: list[dict], hot: _HotShingles) -> list[dict]:
    """Count a bucket's shingles and replace each message's values with the tokens of its shared shingles."""
    # Batches with identical sets have the same batch id and are deduplicated.
    manifests = {row["batch"]: row for row in bucket_rows if row["set_ids"]}.values()
    messages = {row["batch"]: row for row in bucket_rows if not row["set_ids"]}.values()
    shingles = np.frombuffer(
        b"".join(message["values"] for message in messages), np.uint64
    )
    unique_idx, inverse_idx = distinct(shingles)
    hot_counts = lookup_sorted(*hot, shingles[unique_idx])
    counts = np.where(hot_counts > 0, hot_counts, np.bincount(inverse_idx))[inverse_idx]

    responses, start = [], 0
    for message in messages:
        owners = _decode_owners(message)
        shared_idx = start + np.flatnonzero(counts[start : start + len(owners)] > 1)
        tokens = (
            np.log2(counts[shared_idx]).astype(np.uint64) << HASH_BITS
            | shingles[shared_idx] >> 64 - HASH_BITS
        )
        responses.append(message | _encode_message(owners[shared_idx - start], tokens))
        start += len(owners)
    return [*manifests, *responses]


def _gather_candidate_sets(responses: list[dict], percent: int) -> pa.Table:
    """Return the sets in one batch that share at least ``percent`` of their shingles, with their shared tokens."""
    manifests, messages = (
        [row for row in responses if bool(row["set_ids"]) == is_manifest]
        for is_manifest in (True, False)
    )
    if [manifest["sent"] for manifest in manifests] != [len(messages)]:
        raise RuntimeError(
            "a retried task read other documents than before; write them to a table first"
        )
    set_ids = np.frombuffer(manifests[0]["set_ids"], _SET_ID_DTYPE)
    owners = np.concatenate([np.zeros(0, np.int64), *map(_decode_owners, messages)])
    tokens = np.frombuffer(
        b"".join(message["values"] for message in messages), np.int64
    )[np.argsort(owners)]
    sizes = set_ids["size"].astype(np.int64)
    counts = np.bincount(owners, minlength=len(set_ids))
    sets = {
        "set_id": _as_bytes(set_ids).tolist(),
        "size": sizes,
        "tokens": list_array(tokens, counts_to_offsets(counts)),
    }
    return pa.table(sets).filter((sizes > 0) & (100 * counts >= percent * sizes))


def build_shingle_sets(documents: DataFrame, width: int, percent: int) -> ShingleSets:
    """Build the set of ``width``-word shingles for each ``text``. A shorter text yields one shingle of all its words.

    Sorting a set's tokens puts the rarest first. A set that shares less than ``percent`` of its shingles cannot reach
    that similarity threshold with any other set, so it is omitted from ``shared``.
    """
    spark = documents.sparkSession
    shingle_stats = stage(
        _compute_shingle_stats(
            documents.select(F.col("doc_id").cast("long"), "text"), width
        )
    )
    total = shingle_stats.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = choose_num_partitions(spark, total, _SHINGLES_PER_BUCKET)
    hot = spark.sparkContext.broadcast(_find_hot_shingles(shingle_stats, total))

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                _partition_shingles(batch["text"], width, num_buckets, hot.value),
                _MESSAGE_SCHEMA,
            )

    def filter_bucket(bucket_rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _filter_shared_shingles(bucket_rows.to_pylist(), hot.value), _MESSAGE_SCHEMA
        )

    def gather_candidates(responses: pa.Table) -> pa.Table:
        return _gather_candidate_sets(responses.to_pylist(), percent)

    shared = (
        documents.select("text")
        .mapInArrow(partition_batches, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(filter_bucket, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("batch")
        .applyInArrow(gather_candidates, "set_id binary, size long, tokens array<long>")
    )
    return ShingleSets(shingle_stats.drop("recur"), shared.dropDuplicates(["set_id"]))
