"""Tests that line deduplication is independent of range partition boundaries."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from rackledger.llm.definitions import LINE_DEDUP_SQL
from rackledger.llm.line_dedup import _scan_sorted_lines, apply_bitmaps, keep_bitmaps
from rackledger.llm.queries import read_table, recurring_lines_removed
from rackledger.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples


def remove_duplicate_lines(
    texts: list[str | None], min_documents: int, keep_first: bool
) -> list[tuple]:
    lines_by_doc = [(text or "").split("\n") for text in texts]
    locations_by_key = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for position, line in enumerate(lines):
            locations_by_key[line.encode().strip().lower()].append((doc_id, position))
    duplicate_groups = [
        locations
        for key, locations in locations_by_key.items()
        if key and len(dict(locations)) >= min_documents
    ]
    dropped = {
        location
        for locations in duplicate_groups
        for location in locations[keep_first:]
    }
    result = []
    for doc_id, lines in enumerate(lines_by_doc):
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        result.append(
            (
                doc_id,
                texts[doc_id] and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(
        LINE_DEDUP_SQL, read_table(spark, data_dir, "documents")
    )

    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(recurring_lines_removed(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("batch_rows", "keep_first"), [(3, False), (3, True), (40, True)]
)
def test_deduplicates_across_batch_and_partition_boundaries(
    spark, batch_rows, keep_first
):
    rng = random.Random(batch_rows)
    lines = ["hot", " HOT\t\r", "", " ", "É", "é", "hot\N{NO-BREAK SPACE}"] * 8 + [
        f"line {n}" for n in range(130)
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.choice([1, 4, 9, 150]) if n < 9 else 5))
        for n in range(60)
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS),
        "keep",
        "version",
        "n_lines",
        "document",
    )

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        cleaned_df = apply_bitmaps(
            documents_df,
            keep_bitmaps(documents_df, min_documents=4, keep_first=keep_first),
        )

    expected = remove_duplicate_lines(texts + EDGE_CASE_TEXTS, 4, keep_first)
    assert (
        to_sorted_tuples(cleaned_df, "doc_id", "text", "n_lines", "n_dropped")
        == expected
    )
    assert set(to_sorted_tuples(cleaned_df, "keep", "version")) == {("mine", "mine")}


def test_only_first_documents_are_pending_when_hot_key_fills_partition():
    constant_columns = dict.fromkeys(
        ["key_high", "key_low", "version", "position"], [0] * 1000
    )
    batches = pa.table(constant_columns | {"doc_id": range(1000)}).to_batches(
        max_chunksize=20
    )

    actual = pa.Table.from_batches(
        _scan_sorted_lines(iter(batches), min_documents=10, keep_first=True)
    )

    assert actual["pending"].to_pylist() == [True] * 10 + [False] * 990


def test_counts_distinct_doc_ids_and_keeps_lines_below_min_chars(spark):
    rows = [
        (1, "own\nall\néé"),
        (1, "own\nall\néé"),
        (1, "all\nown"),
        (None, "éé\nall"),
        (0, "all\nown\néé"),
    ]
    documents_df = create_documents_df(spark, rows)

    cleaned_df = apply_bitmaps(
        documents_df, keep_bitmaps(documents_df, min_documents=3, min_chars=3)
    )

    expected = [
        (0, "own\néé"),
        (1, "own"),
        (1, "own\néé"),
        (1, "own\néé"),
        (None, "éé"),
    ]
    assert to_sorted_tuples(cleaned_df, "doc_id", "text") == expected


def test_bitmap_stores_only_blocks_with_dropped_lines(spark):
    documents_df = create_documents_df(spark, ["\n" * 130 + "x" + "\n" * 500, "x", "y"])

    bitmaps = {
        row.doc_id: row.keep
        for row in keep_bitmaps(documents_df, min_documents=2).collect()
    }

    assert bitmaps == {0: {2: ~0b100}, 1: {0: ~0b1}}


def test_handles_empty_input(spark):
    documents_df = create_documents_df(spark, [])

    assert apply_bitmaps(documents_df, keep_bitmaps(documents_df)).collect() == []
