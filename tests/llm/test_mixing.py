"""Tests that source mixing meets its target sizes using unbiased randomized rounding."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rackledger.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    select_pivotal_sample,
    plan_mix,
)
from rackledger.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    add_conflicting_columns,
    words,
)
from tests.support import rows_of, to_sorted_tuples


def compute_redistributed_targets(sizes: dict) -> dict:
    weights = {
        source: rank % 3 + 1
        for rank, source in enumerate(
            sorted(sizes, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if size_per_weight * weights[source] > 3 * sizes[source]
            }
        ):
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(plan: list[dict]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = compute_redistributed_targets(sizes)
    for row in plan:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max_doc_sizes[source] / 2 + 1e-6
        )
        assert (
            row["copies"] <= 3
            and abs(row["copies"] - targets[source] / max(sizes[source], 1)) < 1
        )


def test_source_mix_meets_targets(spark, data_dir):
    mixed_df = source_mix(spark, data_dir)

    assert_meets_targets(rows_of(mixed_df))
    sizes = sorted(
        (row["doc_id"], len(words(row["text"])))
        for row in read_parquet_rows(data_dir, "documents")
    )
    assert to_sorted_tuples(mixed_df, "doc_id", "size") == sizes


def test_plan_is_order_independent_with_deep_tree_skew_and_edge_case_sources(spark):
    rng = random.Random(1)
    sources = (
        [None] * 4 + ["ä"] * 2 + ["hot"] * 700 + ["Z"] * 50 + ["mid"] * 120 + ["b"] * 9
    )
    texts = [*EDGE_CASE_TEXTS[:6], *("w " * rng.randint(1, 60) for _ in sources[6:])]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts, sources),
        "size",
        "copies",
        "target",
        "document",
    )
    weights_df = assign_cyclic_weights(documents_df)

    plan_df = plan_mix(documents_df, weights_df, fan_in=6)

    assert_meets_targets(rows_of(plan_df))
    assert to_sorted_tuples(plan_df) == to_sorted_tuples(
        plan_mix(documents_df.repartition(5), weights_df, fan_in=6)
    )
    expected_counts = {
        (doc_id, "mine"): count
        for doc_id, count in to_sorted_tuples(plan_df, "doc_id", "copies")
        if count
    }
    assert (
        Counter(to_sorted_tuples(apply_mix(documents_df, plan_df), "doc_id", "copies"))
        == expected_counts
    )


def test_pivotal_sample_preserves_inclusion_probabilities_across_document_sizes(spark):
    group = F.col("id") % 4
    size = F.lit([1, 50, 1, 50])[group.cast("int")]
    probability = F.lit([0.2, 0.2, 0.7, 0.7])[group.cast("int")]
    candidates_df = spark.range(20_000).select(
        F.lit("web").alias("source"),
        F.col("id").alias("doc_id"),
        F.lit(20_000).alias("rows"),
        size.alias("size"),
        (size * probability).alias("mass"),
    )

    sample_counts = Counter(
        row.doc_id % 4
        for row in select_pivotal_sample(candidates_df, fan_in=32, seed=0).collect()
    )

    assert [sample_counts[group] / 5000 for group in range(4)] == pytest.approx(
        [0.2, 0.2, 0.7, 0.7], abs=0.025
    )
    assert sample_counts[0] + sample_counts[2] + 50 * (
        sample_counts[1] + sample_counts[3]
    ) == pytest.approx(5000 * 51 * 0.9, abs=25)


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b c d"), (2, "a b c d e f g h")]
    documents_df = create_documents_df(
        spark, rows, ["kept", "kept", "kept", "unweighted"]
    )

    plan_df = plan_mix(
        documents_df,
        spark.createDataFrame(
            [("kept", 1.0), ("absent", 5.0)], "source string, weight double"
        ),
    )

    assert to_sorted_tuples(plan_df, "doc_id", "target", "copies") == [
        (1, 16, 2),
        (1, 16, 2),
        (2, 0, 0),
        (None, 16, 2),
    ]
    assert (
        to_sorted_tuples(apply_mix(documents_df, plan_df), "doc_id")
        == [(1,)] * 4 + [(None,)] * 2
    )


def test_handles_empty_input(spark):
    documents_df = create_documents_df(spark, [])

    assert plan_mix(documents_df, assign_cyclic_weights(documents_df)).collect() == []
