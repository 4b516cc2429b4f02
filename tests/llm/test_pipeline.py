"""End-to-end tests that each corpus pipeline stage transforms the previous stage's output."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rackledger.llm.packing import assemble_sequences
from rackledger.llm.queries import read_table
from rackledger.llm.runtime import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    compute_brute_force_components,
    count_valid_sequences,
    create_documents_df,
    apply_random_edits,
    ids_of,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import rows_of


def test_stages_handle_injected_duplicates_edge_cases_and_conflicting_columns(
    spark, small_dir
):
    corpus_df = read_table(spark, small_dir, "documents")
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(small_dir, "labels")
    }
    original = max(
        (
            row["text"]
            for row in read_parquet_rows(small_dir, "documents")
            if labels.get(row["doc_id"])
        ),
        key=len,
    )
    duplicate_rows = [
        (9001, original),
        (9001, original),
        (9002, apply_random_edits(random.Random(0), original, 2)),
        (None, original),
    ]
    injected_df = create_documents_df(
        spark, [*duplicate_rows, *enumerate(EDGE_CASE_TEXTS, 9100)]
    ).withColumn("source", F.lit(None))
    documents_df = add_conflicting_columns(
        corpus_df.unionByName(injected_df, allowMissingColumns=True),
        "quality",
        "row",
        "n_dropped",
        "copies",
    )

    results = [documents_df]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], small_dir)))

    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])
    quality_filtered, line_deduped, doc_deduped, mixed, packed = map(
        rows_of, results[1:]
    )
    retained_ids = {row["doc_id"] for row in quality_filtered}
    assert sum(
        (doc_id in retained_ids) == bool(label) for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)

    def get_max_line_doc_frequency(rows: list[dict]) -> int:
        return max(
            Counter(
                line
                for row in rows
                for line in set((row["text"] or "").split("\n"))
                if line
            ).values()
        )

    assert (
        get_max_line_doc_frequency(line_deduped)
        < 10
        <= get_max_line_doc_frequency(quality_filtered)
    )
    assert all(row["n_chars"] in (None, len(row["text"] or "")) for row in line_deduped)

    rows_with_id = sorted(
        (row for row in line_deduped if row["doc_id"] is not None),
        key=lambda row: row["doc_id"],
    )
    representative_ids = {
        rows_with_id[root]["doc_id"]
        for _, _, root in compute_brute_force_components(
            [row["text"] for row in rows_with_id], 5, 80
        )
    }
    assert sorted(row["doc_id"] for row in doc_deduped) == sorted(representative_ids)
    assert not {9001, 9002} & representative_ids

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        copy_counts.keys() < representative_ids and 1 < max(copy_counts.values()) <= 3
    )
    assert sum(piece["length"] for piece in packed) == sum(
        len(ids_of(row["text"])) + 1 for row in mixed
    )
    assert count_valid_sequences(packed, 1024) < len(packed)


def test_final_stage_output_is_sufficient_to_assemble_training_sequences(
    spark, small_dir
):
    rows = [
        (1, "a short text"),
        (1, "a short text"),
        (2, None),
        (3, " ".join(map(str, range(1500)))),
    ]
    _, pack = corpus_pipeline.STAGES[-1]

    packed_df = stage(pack(spark, create_documents_df(spark, rows), small_dir))

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    expected = {doc_id: [*ids_of(text), 2] for doc_id, text in rows}
    for piece in packed_df.collect():
        actual = sequences[piece.sequence_id][piece.offset :][: piece.length]
        assert actual.tolist() == expected[piece.doc_id][piece.start :][: piece.length]
    assert sum(map(len, sequences.values())) == sum(
        len(expected[doc_id]) for doc_id, _ in rows
    )
    assert max(map(len, sequences.values())) == 1024


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
