"""Tests for approximate nearest neighbour search against a brute-force reference."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rackledger.llm.arrays import mix64
from rackledger.llm.neighbours import nearest_neighbours
from rackledger.llm.queries import nearest_vectors
from rackledger.llm.stable_hashing import StableHashes
from tests.llm.support import read_parquet_rows, add_conflicting_columns
from tests.support import to_sorted_tuples


def create_vectors_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def validate_and_compute_recall(
    neighbours: list[tuple], matrix: np.ndarray, k: int
) -> float:
    """Validate neighbour ranks and scores, with every twentieth row as a query, and return recall@k."""
    matrix, hits = matrix.astype(float), 0
    query_ids = range(0, len(matrix), 20)
    assert [row[:2] for row in neighbours] == list(product(query_ids, range(1, k + 1)))
    for i, query_id in enumerate(query_ids):
        _, _, ids, scores = zip(*neighbours[i * k : (i + 1) * k])
        exact_scores = (matrix * matrix[query_id]).sum(axis=1)
        ranking = [
            row
            for row in np.argsort(-exact_scores, kind="stable").tolist()
            if row != query_id
        ]
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert list(ids) == [row for row in ranking if row in ids]
        hits += len(set(ids) & set(ranking[:k]))
    return hits / len(neighbours)


def test_probes_are_ordered_by_distance_from_query():
    index = StableHashes(dimensions=5, largest_norm=1, hashes=4, probes=30)
    query = np.array([[0.5, -0.5, 0.5, 0, 0.5]])
    key, slot_offsets, steps = (
        part.ravel() for part in index._slots(np.pad(query, ((0, 0), (0, 1))))
    )

    perturbations = np.array(list(product([-1, 0, 1], repeat=4)))
    costs = (
        np.where(perturbations < 0, slot_offsets, 1 - slot_offsets) ** 2
        * abs(perturbations)
    ).sum(axis=1)
    keys = mix64(key + (perturbations.view(np.uint64) * steps).sum(axis=1))
    assert (
        index.probed_buckets(query).ravel().tolist()
        == keys[np.argsort(costs)[:30]].tolist()
    )
    assert index.probed_buckets(query)[0, 0, 0] == index.buckets(query)[0, 0]


def test_query_meets_recall_target(spark, data_dir):
    rows = sorted(
        read_parquet_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])

    assert (
        validate_and_compute_recall(
            to_sorted_tuples(nearest_vectors(spark, data_dir)), matrix, 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_skewed_bucket_and_small_tiles(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.standard_normal((6000, 24)) * rng.uniform(0.5, 1.5, (6000, 1))
    ).astype(np.float32)
    matrix[1::3] = matrix[np.argmax(np.linalg.norm(matrix, axis=1))]
    vectors_df = create_vectors_df(spark, list(enumerate(matrix)))

    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k=10,
        sample_queries=100,
        tile_rows=1000,
    )

    assert (
        0.9 <= validate_and_compute_recall(to_sorted_tuples(result_df), matrix, 10) < 1
    )


def test_handles_invalid_vectors_ties_duplicates_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        *enumerate([None, [], [0, -0.0], [1, None], [np.nan, 1], [1, -np.inf]], 5),
        (None, [1, 1]),
    ]
    valid_rows = [
        (0, [1, 2]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [2]),
        (3, [-1, -1]),
        (4, [0, 3]),
    ]
    vectors_df = add_conflicting_columns(
        create_vectors_df(spark, valid_rows + invalid_rows),
        "cell",
        "score",
        "rank",
        "query_id",
    )

    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 5 = 0"))

    assert to_sorted_tuples(result_df) == [
        (0, 1, 4, 6),
        (0, 2, 1, 2),
        (0, 3, 2, 2),
        (0, 4, 3, -3),
    ]


def test_handles_empty_input(spark):
    assert (
        nearest_neighbours(
            create_vectors_df(spark, []), create_vectors_df(spark, [])
        ).collect()
        == []
    )
