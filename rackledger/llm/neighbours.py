"""Nearest neighbour search by inner product, using multiprobe hashing and exact reranking.

Each row is hashed to one bucket per table, and each query is routed to the buckets it probes. Buckets are grouped into
cells. To handle skew, a cell with too many rows or queries is split into a grid of tiles, which distributes a hot
bucket across tasks without dropping candidates. Each tile returns its top candidates with exact scores, and these are
merged per query.
"""

import logging
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.llm.arrays import (
    GOLDEN_RATIO_64,
    assign_buckets,
    distinct,
    list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    iter_runs,
)
from rackledger.llm.runtime import prepare_session, stage, staged
from rackledger.llm.stable_hashing import StableHashes

_log = logging.getLogger(__name__)

_ROWS_PER_BUCKET = 256
_ROWS_PER_QUERY_IN_TILE = 16
_VECTORS_PER_BATCH = 512
_ELEMENTS_PER_BATCH = 1 << 20


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return stage(
        valid.groupBy(F.col("vec_id").cast("long")).agg(
            F.min("embedding").alias("embedding")
        )
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert the vectors to a zero-padded float64 matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _assign_to_cells(
    vectors: DataFrame, index: StableHashes, num_cells: int, probing: bool
) -> DataFrame:
    """Return one row per vector and ``cell`` it hashes to, with the vector's ``buckets`` in that cell."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                block = batch.slice(start, _VECTORS_PER_BATCH)
                matrix = _to_padded_matrix(block["embedding"], index.dimensions)
                buckets = (
                    index.probed_buckets(matrix) if probing else index.buckets(matrix)
                )
                buckets = np.sort(buckets.reshape(len(block), -1))
                row_idx = np.repeat(np.arange(len(block)), buckets.shape[1])
                cells = assign_buckets(buckets.ravel(), num_cells)
                offsets = run_offsets(row_idx, cells)
                assigned = block.take(row_idx[offsets[:-1]]).append_column(
                    "cell", pa.array(cells[offsets[:-1]])
                )
                yield assigned.append_column(
                    "buckets", list_array(buckets.ravel().view(np.int64), offsets)
                )

    vector_type = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(
        assign_batches,
        f"vec_id long, embedding {vector_type}, cell int, buckets array<long>",
    )


def _first_n_per_run(keys: np.ndarray, n: int) -> np.ndarray:
    offsets = run_offsets(keys)
    return concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), n))


def _group_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
    bucket_lists = table["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    order = np.argsort(buckets)
    row_idx = offsets_to_row_indices(
        counts_to_offsets(bucket_lists.value_lengths().to_numpy())
    )[order]
    return {bucket: row_idx[run] for bucket, run in iter_runs(buckets[order])}


class _Tile:
    """A local top-k search over a subset of rows and the queries that probe their buckets."""

    def __init__(self, rows: pa.Table, queries: pa.Table, dimensions: int, k: int):
        # Duplicate vectors tie, so keep only the first k + 1 by id: k neighbours plus one that may be the query itself.
        bits = _to_padded_matrix(rows["embedding"], dimensions).view(np.uint64)
        hashes = sum(
            mix64(column + salt)
            for column, salt in zip(
                bits.T, np.arange(dimensions, dtype="u8") * GOLDEN_RATIO_64
            )
        )
        order = np.lexsort([rows["vec_id"].to_numpy(), hashes])
        del bits
        rows = rows.take(order[_first_n_per_run(hashes[order], k + 1)])

        self._k = k
        self._rows, self._queries = (
            _to_padded_matrix(table["embedding"], dimensions)
            for table in (rows, queries)
        )
        self._row_ids, self._query_ids = (
            table["vec_id"].to_numpy() for table in (rows, queries)
        )
        self._members = _group_by_bucket(rows)
        self._visitors = _group_by_bucket(queries)

    def _candidates(self) -> Iterator[np.ndarray]:
        """Yield candidate (query, row) pairs as flat indices. Large buckets go first to tighten pruning early."""
        thresholds = np.full(len(self._queries), np.finfo(float).min)
        tolerance = (
            1e-12
            * np.linalg.norm(self._queries, axis=1)
            * np.linalg.norm(self._rows, axis=1).max()
        )
        for bucket in sorted(
            self._members.keys() & self._visitors.keys(),
            key=lambda key: -len(self._members[key]),
        ):
            row_idx = self._members[bucket]
            probe_idx = self._visitors[bucket]
            vectors = self._rows[row_idx].T
            for query_idx in np.array_split(
                probe_idx, len(probe_idx) * len(row_idx) // _ELEMENTS_PER_BATCH + 1
            ):
                scores = self._queries[query_idx] @ vectors
                scores[self._query_ids[query_idx, None] == self._row_ids[row_idx]] = (
                    -np.inf
                )
                if len(row_idx) > self._k:
                    thresholds[query_idx] = np.maximum(
                        thresholds[query_idx],
                        np.partition(scores, -self._k)[:, -self._k],
                    )
                query_pos, row_pos = np.nonzero(
                    scores >= (thresholds[query_idx] - tolerance[query_idx])[:, None]
                )
                yield query_idx[query_pos] * len(self._rows) + row_idx[row_pos]

    def _rerank(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k pairs, rescored one by one because matrix product rounding varies by position."""
        pairs = pairs[distinct(pairs)[0]]
        query_idx, row_idx = np.divmod(pairs, len(self._rows))
        batches = np.array_split(
            np.arange(len(pairs)),
            len(pairs) * self._rows.shape[1] // _ELEMENTS_PER_BATCH + 1,
        )
        scores = np.concatenate(
            [
                (self._queries[query_idx[batch]] * self._rows[row_idx[batch]]).sum(
                    axis=1
                )
                for batch in batches
            ]
        )
        order = np.lexsort([self._row_ids[row_idx], -scores, query_idx])
        top_k = order[_first_n_per_run(query_idx[order], self._k)]
        return pairs[top_k], scores[top_k]

    def nearest(self) -> list[np.ndarray]:
        buffer, num_pending = [np.zeros(0, np.int64)], 0
        for pairs in self._candidates():
            buffer.append(pairs)
            num_pending += len(pairs)
            if num_pending > _ELEMENTS_PER_BATCH:
                buffer = [self._rerank(np.concatenate(buffer))[0]]
                num_pending = 0
        pairs, scores = self._rerank(np.concatenate(buffer))
        return [
            self._query_ids[pairs // len(self._rows)],
            self._row_ids[pairs % len(self._rows)],
            scores,
        ]


def _search(
    rows: DataFrame, queries: DataFrame, index: StableHashes, k: int, tile_rows: int
) -> DataFrame:
    num_cells = 2 * rows.count() * index.tables // tile_rows + 1
    entries = _assign_to_cells(rows, index, num_cells, probing=False)
    probes = _assign_to_cells(queries, index, num_cells, probing=True)

    def count_slices(df: DataFrame, side: str, slice_size: float) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / slice_size).alias(f"{side}_slices")
        )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_slice = F.pmod(F.xxhash64("vec_id"), f"{side}_slices").alias(
            f"{side}_slice"
        )
        other_slices = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)
        ).alias(f"{other_side}_slice")
        return df.join(grid, "cell").select(*df.columns, own_slice, other_slices)

    def search_tile(tile_entries: pa.Table, tile_probes: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        if not len(tile_entries) or not len(tile_probes):
            return schema.empty_table()
        return pa.table(
            _Tile(tile_entries, tile_probes, index.dimensions, k).nearest(),
            schema=schema,
        )

    tile_queries = tile_rows / _ROWS_PER_QUERY_IN_TILE
    grid = stage(
        count_slices(entries, "row", tile_rows).join(
            count_slices(probes, "query", tile_queries), "cell"
        )
    )
    tile_keys = ["cell", "row_slice", "query_slice"]
    tiles = (
        assign_tiles(entries, "row", "query")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(probes, "query", "row").groupBy(tile_keys))
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


@staged
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    sample_queries: int = 256,
    tile_rows: int = 65_536,
) -> DataFrame:
    """Find each query's approximate top ``k`` other vectors by inner product, as query_id, rank, vec_id and score.

    Both DataFrames need ``vec_id`` and ``embedding``. An exact search for up to ``sample_queries`` queries provides
    the ground truth for tuning the number of hashes and probes to reach ``recall``. Queries with fewer than ``k``
    results fall back to exact search.

    Ties are broken by the smaller id. Rows with a null id are dropped, as are vectors that are null, all zero or
    contain a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Short vectors are zero-padded, and other columns are ignored.
    """
    prepare_session(vectors.sparkSession)
    rows = _get_valid_vectors(vectors)
    queries = _get_valid_vectors(queries)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    num_rows, dimensions, max_norm = rows.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    dimensions = max(
        dimensions or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1
    )
    exact_index = StableHashes(dimensions, max_norm or 1.0)

    sample = stage(queries.orderBy(F.xxhash64("vec_id")).limit(sample_queries))
    ground_truth = stage(_search(rows, sample, exact_index, k, tile_rows))
    neighbours = rows.join(F.broadcast(ground_truth), "vec_id").toArrow()
    sample_table = sample.toArrow().sort_by("vec_id")
    if not len(neighbours):
        return _search(rows, queries, exact_index, k, tile_rows)
    index, sample_recall = replace(exact_index, tables=tables).tuned(
        _to_padded_matrix(sample_table["embedding"], dimensions),
        np.searchsorted(
            sample_table["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        ),
        _to_padded_matrix(neighbours["embedding"], dimensions),
        num_rows / _ROWS_PER_BUCKET,
        recall,
    )
    _log.info(
        "%s finds %.3f of the exact neighbours of %d sampled queries",
        index,
        sample_recall,
        len(sample_table),
    )

    results = stage(_search(rows, queries, index, k, tile_rows))
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = stage(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    )
    if incomplete_queries.isEmpty() or not index.hashes:
        return results
    return results.join(complete_ids, "query_id", "semi").unionByName(
        _search(rows, incomplete_queries, exact_index, k, tile_rows)
    )
