"""Count the n-grams of a corpus into shards, with one shuffle for the vocabulary and one per n-gram order.

Each batch is pre-aggregated on the map side and shuffled as one compressed block (the ``parcel`` column) per shard.
Each shard's reducer sums its blocks, writes the shard, and emits the suffix of each distinct n-gram to the next lower
order. Counting those suffixes gives the Kneser-Ney continuation counts. No n-grams are pruned.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rackledger.llm.arrays import (
    assign_buckets,
    distinct,
    counts_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    iter_runs,
)
from rackledger.llm.ngram_tables import (
    NUM_CONTEXT_STATS,
    FIRST_WORD_ID,
    HashTable,
    NgramLayout,
    NgramTable,
    hash_columns,
    build_ngrams,
    hash_tokens,
)
from rackledger.llm.runtime import choose_num_partitions, stage
from rackledger.llm.shards import write_shard
from rackledger.llm.texts import iter_chunks

_CHUNK_BYTES = 4 << 20
_TEXT_BYTES_PER_WORD = 32

_CONTEXT_STATS_FIELDS = ["total", "ones", "twos", "more"]
# Tasks emit three row types: compressed blocks, shard files with summary stats, and partial stats for salted contexts.
_OUTPUT_SCHEMA = pa.schema(
    {"shard": pa.int32(), "rows": pa.int32(), "parcel": pa.binary()}
    | {"file": pa.string(), "sums": pa.list_(pa.int64())}
    | dict.fromkeys(["context", *_CONTEXT_STATS_FIELDS], pa.int64())
)


def _build_output_table(**columns) -> pa.Table:
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _OUTPUT_SCHEMA
        ],
        schema=_OUTPUT_SCHEMA,
    )


def _pack(shard_ids: np.ndarray, values: np.ndarray) -> pa.Table:
    """Serialize columns of 32-bit integers into one compressed block per shard.

    Sorting, delta encoding and byte shuffling let the values compress to about a third of their size.
    """
    sort_idx = np.argsort(shard_ids.astype(np.int64) << 32 | values[0])
    values = values.take(sort_idx, axis=1).astype("<u4", copy=False)
    runs = dict(iter_runs(shard_ids[sort_idx]))
    blocks = []
    for run in runs.values():
        shard_values = values[:, run].copy()
        shard_values[0, 1:] = np.diff(shard_values[0])
        byte_planes = shard_values.view(np.uint8).reshape(-1, 4).T
        blocks.append(pa.compress(byte_planes.tobytes(), "zstd", asbytes=True))
    return _build_output_table(
        shard=list(runs),
        rows=[run.stop - run.start for run in runs.values()],
        parcel=blocks,
    )


def _unpack(blocks: pa.Table, num_fields: int) -> np.ndarray:
    offsets = counts_to_offsets(blocks["rows"].to_numpy())
    values = np.empty((num_fields, offsets[-1]), "<u4")
    for block, start, end in zip(blocks["parcel"], offsets, offsets[1:]):
        byte_planes = np.frombuffer(
            pa.decompress(block.as_buffer(), 4 * num_fields * (end - start), "zstd"),
            np.uint8,
        )
        values[:, start:end] = (
            np.stack(byte_planes.reshape(4, -1), axis=1)
            .view("<u4")
            .reshape(num_fields, -1)
        )
        np.cumsum(values[0, start:end], out=values[0, start:end])
    return values


def _map_texts(
    texts: DataFrame, build_blocks: Callable[[list[bytes]], pa.Table]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                yield from build_blocks(chunk).to_batches()

    return texts.mapInArrow(map_batches, from_arrow_schema(_OUTPUT_SCHEMA))


def _reduce_by_shard(
    blocks: DataFrame, build_shard: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    blocks = blocks.where(F.col("parcel").isNotNull()).select("shard", "rows", "parcel")
    return stage(
        blocks.groupBy("shard").applyInArrow(
            build_shard, from_arrow_schema(_OUTPUT_SCHEMA)
        )
    )


def _collect_manifest(
    output: DataFrame, num_shards: int
) -> tuple[list[str | None], list[Row]]:
    """Collect each shard's file name (None if empty) and the metadata rows of the written shards."""
    manifest = (
        output.where(F.col("file").isNotNull())
        .select("shard", "file", "sums")
        .collect()
    )
    return (
        list(map({row.shard: row.file for row in manifest}.get, range(num_shards))),
        manifest,
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def count_words(
    texts: DataFrame, folder: str, shard_size: int
) -> tuple[HashTable, NgramLayout, int, int]:
    """Return the lookup table of token ids and counts, the n-gram layout, the token count and the vocabulary size.

    Ids are assigned round-robin across shards and by descending frequency within each, so frequent words get small ids.
    """
    spark = texts.sparkSession
    num_shards = choose_num_partitions(
        spark,
        texts.agg(F.sum(F.octet_length("text"))).first()[0],
        shard_size * _TEXT_BYTES_PER_WORD,
    )

    def build_blocks(chunk: list[bytes]) -> pa.Table:
        hashes = np.sort(hash_tokens(chunk)[0])
        offsets = run_offsets(hashes)
        hashes = hashes[offsets[:-1]]
        values = np.stack(
            [hashes >> 32, hashes, np.diff(offsets)], dtype=np.uint32, casting="unsafe"
        )
        return _pack(assign_buckets(hashes, num_shards), values)

    def build_shard(blocks: pa.Table) -> pa.Table:
        shard_id = blocks["shard"][0].as_py()
        high_bits, low_bits, counts = _unpack(blocks, 3)
        hashes = high_bits.astype(np.uint64) << 32 | low_bits
        unique_idx, inverse = distinct(hashes)
        counts = np.bincount(inverse, counts).astype(np.int64)
        ids = (
            FIRST_WORD_ID
            + shard_id
            + num_shards * np.argsort(np.argsort(-counts, kind="stable"))
        )
        file_name = write_shard(
            folder,
            hashes=hashes[unique_idx],
            rows=_downcast(np.stack([ids, counts], axis=1)),
        )
        stats = [
            counts.sum(),
            len(counts),
            ids.max(),
            ids[counts > shard_size // 4].max(initial=0),
        ]
        return _build_output_table(shard=[shard_id], file=[file_name], sums=[stats])

    files, manifest = _collect_manifest(
        _reduce_by_shard(_map_texts(texts, build_blocks), build_shard), num_shards
    )
    shard_stats = np.array([row.sums for row in manifest], np.int64).reshape(-1, 4)
    num_tokens, vocab_size = shard_stats[:, :2].sum(axis=0).tolist()
    max_id, max_frequent_id = (
        shard_stats[:, 2:].max(axis=0, initial=FIRST_WORD_ID - 1).tolist()
    )
    if max_id >> 32:
        raise ValueError(f"{vocab_size} distinct words are too many for 32-bit ids")
    layout = NgramLayout(
        choose_num_partitions(spark, num_tokens, shard_size),
        max_id.bit_length(),
        max_frequent_id + 1,
    )
    return HashTable(folder, files, 2), layout, num_tokens, vocab_size


def _pack_ngram_counts(ngrams: np.ndarray, layout: NgramLayout) -> pa.Table:
    unique_idx, inverse = distinct(hash_columns(ngrams))
    ngrams = ngrams.take(unique_idx, axis=1)
    return _pack(
        layout.place(ngrams)[0],
        np.vstack([ngrams, np.bincount(inverse).astype(np.uint32)]),
    )


def _compute_context_stats(context_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute context statistics, with one column per zero-based context id."""
    return np.array(
        [
            np.bincount(context_ids, weights)
            for weights in (counts, counts == 1, counts == 2, counts > 2)
        ],
        int,
    )


def _build_ngram_shard(
    blocks: pa.Table, order: int, layout: NgramLayout, folder: str
) -> pa.Table:
    values = _unpack(blocks, order + 1)
    _, keys, context_hashes, is_salted = layout.place(values[:-1])
    unique_idx, inverse = distinct(keys)
    counts = np.bincount(inverse, values[-1]).astype(np.int64)
    keys = keys[unique_idx]
    is_salted = is_salted[unique_idx]
    suffixes = values[1:-1].take(unique_idx, axis=1)
    context_hashes = context_hashes[unique_idx[is_salted]]
    del values, unique_idx, inverse

    context_ids = offsets_to_row_indices(run_offsets(keys >> layout.word_bits))
    stats = _compute_context_stats(context_ids, counts)
    unique_idx, codes = distinct(
        hash_columns(stats)[context_ids] + counts.view(np.uint64)
    )
    rows = np.vstack([counts[unique_idx], stats[:, context_ids[unique_idx]]]).T
    file_name = write_shard(folder, keys=keys, codes=_downcast(codes), rows=rows)
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    outputs = [
        _build_output_table(
            shard=[blocks["shard"][0].as_py()], file=[file_name], sums=[count_of_counts]
        )
    ]
    del context_ids, stats, codes

    unique_idx, inverse = distinct(context_hashes)
    partial_stats = dict(
        zip(_CONTEXT_STATS_FIELDS, _compute_context_stats(inverse, counts[is_salted]))
    )
    outputs.append(
        _build_output_table(
            context=context_hashes[unique_idx].view(np.int64), **partial_stats
        )
    )
    if order > 1:
        outputs.append(_pack_ngram_counts(suffixes, layout))
    return pa.concat_tables(outputs)


def _build_context_table(output: DataFrame, folder: str, shard_size: int) -> HashTable:
    partial_stats = output.where(F.col("context").isNotNull())
    num_shards = partial_stats.count() // shard_size + 1

    def build_shard(contexts: pa.Table) -> pa.Table:
        hashes = contexts["context"].to_numpy().view(np.uint64)
        sort_idx = np.argsort(hashes)
        rows = np.stack(
            [contexts[name].to_numpy()[sort_idx] for name in _CONTEXT_STATS_FIELDS],
            axis=1,
        )
        file_name = write_shard(folder, hashes=hashes[sort_idx], rows=rows)
        return _build_output_table(
            shard=[contexts["shard"][0].as_py()], file=[file_name]
        )

    stats = partial_stats.groupBy("context").agg(
        *(F.sum(name).alias(name) for name in _CONTEXT_STATS_FIELDS)
    )
    sharded = stats.withColumn(
        "shard", F.shiftright(F.shiftrightunsigned("context", 32) * num_shards, 32)
    )
    files, _ = _collect_manifest(
        sharded.groupBy("shard").applyInArrow(
            build_shard, from_arrow_schema(_OUTPUT_SCHEMA)
        ),
        num_shards,
    )
    return HashTable(folder, files, NUM_CONTEXT_STATS)


def estimate_discounts(count_of_counts: list[int]) -> tuple[float, float, float]:
    """Estimate Chen and Goodman's discounts for counts of 1, 2 and 3+.

    Falls back to (0.5, 1.0, 1.5) if any count of counts is zero or any discount is not positive.
    """
    if all(count_of_counts):
        n1, n2, n3, n4 = count_of_counts
        base = n1 / (n1 + 2 * n2)
        discounts = (
            1 - 2 * base * n2 / n1,
            2 - 3 * base * n3 / n2,
            3 - 4 * base * n4 / n3,
        )
        if min(discounts) > 0:
            return discounts
    return 0.5, 1.0, 1.5


def count_ngrams(
    texts: DataFrame, vocab: HashTable, layout: NgramLayout, order: int, shard_size: int
) -> list[NgramTable]:
    """Build one n-gram table per order, from unigrams up to ``order``."""

    def build_blocks(chunk: list[bytes]) -> pa.Table:
        hashes, offsets = hash_tokens(chunk)
        return _pack_ngram_counts(
            build_ngrams(vocab.get(hashes)[:, 0].astype(np.uint32), offsets, order),
            layout,
        )

    def make_shard_builder(n: int) -> Callable[[pa.Table], pa.Table]:
        return lambda blocks: _build_ngram_shard(blocks, n, layout, vocab.folder)

    tables = []
    output = _map_texts(texts, build_blocks)
    for n in range(order, 0, -1):
        output = _reduce_by_shard(output, make_shard_builder(n))
        files, manifest = _collect_manifest(output, layout.shards)
        discounts = estimate_discounts(
            [sum(row.sums[i] for row in manifest) for i in range(4)]
        )
        salted_contexts = _build_context_table(output, vocab.folder, shard_size)
        tables.insert(
            0, NgramTable(vocab.folder, layout, files, salted_contexts, discounts)
        )
    return tables
