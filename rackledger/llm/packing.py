"""Pack tokenized documents into training sequences, with lower bounds that certify the packing quality.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. Dual feasible functions
(Fekete and Schepers, 2001) give a lower bound on a partition's sequence count. A partition that meets its bound is
certified optimal and finalized. Underfilled sequences from the other partitions are reshuffled and repacked.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.llm.arrays import (
    distinct,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from rackledger.llm.pretokens import worker_encoder
from rackledger.llm.runtime import prepare_session, stage
from rackledger.llm.texts import iter_chunks
from rackledger.llm.vocabularies import read_tokenizer
from rackledger.operators.running import with_running_counts

_ID_BYTES = 4
_FIRST_PASS_CAPACITY_FACTOR = 12
_PLACEMENT_SCHEMA = "piece_id long, length long, sequence_id long, offset long, fill long, part long, bins long, bound long"


class PackingResult(NamedTuple):
    """The placed ``pieces``, and ``certificates`` with the sequence count and lower bound per step and partition."""

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    documents: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result only if it is longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the ``ids`` as little-endian 32-bit integers. Only a
    document's first piece can be shorter than ``capacity``. A null or empty text yields just the EOS token. Each row
    is treated as a separate document, even with a null or duplicate id, and other columns are ignored.
    """
    tokenizer = prepare_session(documents.sparkSession).sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value)
        for batch in batches:
            for chunk_rows, texts in iter_chunks(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                sizes = np.diff(offsets) + 1
                counts = -(-sizes // capacity)
                row_idx = offsets_to_row_indices(counts_to_offsets(counts))
                piece_idx = concat_ranges(np.zeros_like(counts), counts)
                end = sizes[row_idx] - (counts[row_idx] - 1 - piece_idx) * capacity
                length = np.minimum(end, capacity)
                buffers = [
                    None,
                    pa.py_buffer(
                        (counts_to_offsets(length) * _ID_BYTES).astype(np.int32)
                    ),
                    pa.py_buffer(ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk_rows].take(row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(row_idx), buffers
                        ),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function rescales lengths so that items that fit in a bin still do, which makes the rescaled total
    a lower bound. Each threshold discards the lengths below it and rounds those above ``capacity - threshold`` up to
    a full bin. The result is evaluated with the identity and with staircase functions, all in integer arithmetic.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    all_sizes = np.arange(capacity + 1)
    functions = [(all_sizes, capacity)]
    for num_steps in range(1, _FIRST_PASS_CAPACITY_FACTOR + 1):
        step, remainder = np.divmod(all_sizes * (num_steps + 1), capacity)
        functions.append(
            (
                np.where(remainder == 0, all_sizes * num_steps, step * capacity),
                num_steps * capacity,
            )
        )

    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    num_rounded_up = counts.sum() - counts_to_offsets(counts)[high]
    bounds = []
    for scaled_sizes, scaled_capacity in functions:
        prefix_sums = counts_to_offsets(scaled_sizes[sizes] * counts)
        bounds.append(
            num_rounded_up - (prefix_sums[low] - prefix_sums[high]) // scaled_capacity
        )
    return int(np.max(bounds))


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, in the fullest bin it fits. Returns its bin id (the bin's first item) and offset."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0
    placements = []
    for item_idx, length in enumerate(lengths.tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_idx
        placements.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _repack(
    pending: DataFrame, num_partitions: int, step: int, capacity: int
) -> DataFrame:
    """Hash-partition whole sequences and repack each partition, keeping its old packing unless bins are saved."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("piece_id", "ascending")])
        columns = {name: table[name].to_numpy() for name in table.column_names}
        num_bins = len(distinct(columns["sequence_id"])[0])
        bin_ids, offsets = pack_best_fit(columns["length"], capacity)
        if (
            new_num_bins := np.count_nonzero(bin_ids == np.arange(len(bin_ids)))
        ) < num_bins:
            num_bins, columns["sequence_id"], columns["offset"] = (
                new_num_bins,
                columns["piece_id"][bin_ids],
                offsets,
            )
        _, sequence_idx = distinct(columns["sequence_id"])
        columns["fill"] = np.bincount(sequence_idx, columns["length"]).astype(np.int64)[
            sequence_idx
        ]
        columns["bins"] = np.full(len(bin_ids), num_bins)
        columns["bound"] = np.full(
            len(bin_ids), lower_bound(columns["length"], capacity)
        )
        return pa.table(columns)

    partition_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(step)), F.lit(num_partitions)
    ).alias("part")
    return (
        pending.select("piece_id", "length", "sequence_id", "offset", partition_id)
        .groupBy("part")
        .applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def _validate_length(capacity: int) -> Column:
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    return F.when(length.between(0, capacity), length).otherwise(
        F.raise_error(f"a length is outside 0..{capacity}")
    )


def _assign_piece_ids(rows: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``length`` and a content-based ``piece_id`` that is independent of partitioning."""
    # Cast to string because Spark can't hash map columns.
    content_hash = F.xxhash64(F.col("piece").cast("string")).alias("values")
    hashed = rows.select("row", "length", content_hash, F.lit(1).alias("pieces"))
    ranked = with_running_counts(hashed, [], ["values", "row"], ["pieces"])
    return stage(
        ranked.select("row", "length", F.col("pieces_before").alias("piece_id"))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    pieces_per_partition: int = 20_000,
    min_improvement: float = 1e-4,
) -> PackingResult:
    """Assign each row a ``sequence_id`` and an ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Repacking continues until every partition is certified optimal, a step runs in a single partition, or a step saves
    at most the fraction ``min_improvement`` of the sequences it repacks. Duplicate rows are packed like any others, a
    null length counts as 0, and a length above the capacity raises an error. Existing ``sequence_id`` and ``offset``
    columns are replaced, and other columns pass through.

    Sequences and their ids are deterministic, regardless of input order and partitioning.
    """
    prepare_session(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    rows = stage(
        pieces.select(
            F.monotonically_increasing_id().alias("row"),
            _validate_length(capacity).alias("length"),
            F.struct("*").alias("piece"),
        )
    )
    piece_ids = _assign_piece_ids(rows)
    default_placement = {
        "sequence_id": F.col("piece_id"),
        "offset": F.lit(0).cast("long"),
    }
    pending = piece_ids.filter(F.col("length") < capacity).withColumns(
        default_placement
    )
    num_pending_pieces = num_pending_sequences = pending.count()

    needs_repack = (F.col("bins") > F.col("bound")) & (F.col("fill") < capacity)
    is_first_piece = F.col("piece_id") == F.col("sequence_id")
    finalized, certificates = [], []
    for step in count():
        num_partitions = max(1, -(-num_pending_pieces // pieces_per_partition))
        packed = stage(_repack(pending, num_partitions, step, capacity))
        certificates.append(
            packed.select(F.lit(step).alias("step"), "part", "bins", "bound").distinct()
        )
        bins_before = num_pending_sequences
        bins_after, num_pending_pieces, num_pending_sequences = packed.agg(
            F.count_if(is_first_piece),
            F.count_if(needs_repack),
            F.count_if(needs_repack & is_first_piece),
        ).first()
        if (
            not num_pending_pieces
            or num_partitions == 1
            or bins_before - bins_after <= min_improvement * bins_before
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack)

    placements = reduce(DataFrame.unionByName, finalized).select(
        "piece_id", *default_placement
    )
    packed_pieces = rows.join(
        piece_ids.join(placements, "piece_id", "left").hint("shuffle_hash"), "row"
    ).select(
        "piece.*",
        *(
            F.coalesce(name, default).alias(name)
            for name, default in default_placement.items()
        ),
    )
    all_certificates = reduce(DataFrame.unionByName, certificates).toDF(
        "step", "partition", "sequences", "lower_bound"
    )
    return PackingResult(packed_pieces, all_certificates)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
