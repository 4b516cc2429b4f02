"""Tests that sequence packing preserves all tokens, places pieces contiguously and computes valid lower bounds."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from rackledger.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    lower_bound,
    pack_pieces,
)
from rackledger.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_valid_sequences,
    create_documents_df,
    ids_of,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import rows_of, to_sorted_tuples


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidate_loads = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        compute_min_bins(rest, capacity, candidate)
        for candidate in candidate_loads
        if max(candidate) <= capacity
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 24), min_size=1, max_size=7))
def test_lower_bound_is_between_total_length_bound_and_optimum(lengths):
    assert (
        -(-sum(lengths) // 24)
        <= lower_bound(np.array(lengths), 24)
        <= compute_min_bins(lengths, 24)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 9, 9), ([34] * 9, 5), ([75] * 4 + [26] * 6, 6)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    first_items, offsets = pack_best_fit(np.array([7, 4, 4, 2, 2]), 10)

    assert first_items.tolist() == [0, 1, 1, 1, 0]
    assert offsets.tolist() == [0, 0, 4, 8, 7]


def test_pieces_preserve_all_document_tokens(spark, data_dir):
    pieces = rows_of(packed_pieces(spark, data_dir))

    expected = set()
    for row in read_parquet_rows(data_dir, "documents"):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.add(
                (row["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        count_valid_sequences(pieces, 1024)
        <= 1.005 * sum(piece["length"] for piece in pieces) / 1024
    )


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(5)
    pieces_df = spark.createDataFrame(
        [(rng.randint(20, 80),) for _ in range(1500)], "length long"
    )

    packing = pack_pieces(pieces_df, capacity=100, pieces_per_partition=60)

    certificates = rows_of(packing.certificates)
    assert all(
        certificate["lower_bound"] <= certificate["sequences"]
        for certificate in certificates
    )
    assert any(
        certificate["lower_bound"] == certificate["sequences"]
        for certificate in certificates
    )
    initial_sequence_count = sum(
        certificate["sequences"]
        for certificate in certificates
        if certificate["step"] == 0
    )
    packed_rows = rows_of(packing.pieces)
    assert len(packed_rows) == 1500
    assert count_valid_sequences(packed_rows, 100) < initial_sequence_count


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    rng = random.Random(6)
    rows = [(doc_id, rng.randint(20, 80), {"lang": "en"}) for doc_id in range(200)] + [
        (7, 30, None)
    ] * 100

    def compute_placements(pieces: list[tuple], num_partitions: int) -> list[tuple]:
        pieces_df = spark.createDataFrame(
            pieces, "doc_id long, length long, tags map<string, string>"
        )
        packing = pack_pieces(
            pieces_df.repartition(num_partitions), capacity=100, pieces_per_partition=60
        )
        return to_sorted_tuples(
            packing.pieces, "sequence_id", "offset", "doc_id", "length"
        )

    assert compute_placements(rows, 1) == compute_placements(rows[::-1], 5)


def test_edge_case_and_duplicate_documents_round_trip_through_packing(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "no id")]
    pieces_df = split_into_pieces(
        add_conflicting_columns(create_documents_df(spark, rows), "ids", "length"),
        capacity=512,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "piece_id", "offset", "part"), capacity=512
    ).pieces

    assembled = assemble_sequences(packed_df).collect()

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    expected = {doc_id: [*ids_of(text), 2] for doc_id, text in rows}
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][row.offset :][: row.length]
            == expected[row.doc_id][row.start :][: row.length]
        )
    assert sum(map(len, sequences.values())) == sum(
        len(expected[doc_id]) for doc_id, _ in rows
    )
    assert set(to_sorted_tuples(packed_df, "piece_id", "part")) == {("mine", "mine")}


def test_handles_empty_input_and_null_lengths_and_rejects_oversized_pieces(spark):
    def create_lengths_df(*values):
        return spark.createDataFrame([(value,) for value in values], "length long")

    assert (
        pack_pieces(split_into_pieces(create_documents_df(spark, []))).pieces.collect()
        == []
    )
    assert (
        count_valid_sequences(
            rows_of(pack_pieces(create_lengths_df(None, 3, 5), 8).pieces), 8
        )
        == 1
    )
    with pytest.raises(PySparkException, match="outside 0..8"):
        pack_pieces(create_lengths_df(9), 8)
