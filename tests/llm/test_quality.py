"""Tests that the random field quality model computes exact marginals and generalizes to held-out documents."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rackledger.llm.arrays import counts_to_offsets
from rackledger.llm.quality import (
    _Objective,
    fit_quality_model,
    line_marginals,
    score_quality,
)
from rackledger.llm.queries import held_out, quality_scores, read_table, training_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_forward_backward_marginals_match_brute_force(coupling):
    chains = [
        np.random.default_rng(length).normal(0, 3, length)
        for length in (1, 9, 2, 1, 5, 8)
    ]
    expected = []
    for log_odds in chains:
        labels = np.array(list(product([0, 1], repeat=len(log_odds))))
        weights = np.exp(
            labels @ log_odds + coupling * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
        )
        expected.extend(weights @ labels / weights.sum())

    offsets = counts_to_offsets(list(map(len, chains)))
    assert line_marginals(np.concatenate(chains), coupling, offsets) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    line_weights = np.array([0.2, 0.3, 0.5, 1, 0.9, 0.1])
    labels = np.array([True, False, False])
    objective = _Objective(
        rng.normal(size=(6, 3)),
        line_weights,
        np.array([0, 3, 4, 6]),
        labels,
        np.full(4, 0.1),
    )
    params = rng.normal(size=4)

    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]

    assert objective(params)[1] == pytest.approx(numerical_gradient, abs=1e-3)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    scores = quality_scores(spark, data_dir).toArrow()

    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    held_out_rows = [
        row
        for row in rows_of(scores)
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out_rows
                    if true_labels[row["doc_id"]] == label
                ]
            )
            >= 0.9
        )

    flipped_label = F.when(held_out(5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, data_dir, model):
    high_quality_ids = {
        row["doc_id"] for row in read_parquet_rows(data_dir, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_parquet_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    high_quality_lines = [
        line for text in texts for line in text.split("\n") if len(line) > 200
    ][:6]
    # Deliberately corrupt the last three lines to simulate low-quality text.
    lines = high_quality_lines[:3] + [
        line.upper().replace(" ", "!! ") for line in high_quality_lines[3:]
    ]

    quality = (
        score_quality(create_documents_df(spark, ["\n".join(lines)]), model)
        .first()
        .quality
    )

    assert [probability > 0.5 for probability in quality.lines] == [True] * 3 + [
        False
    ] * 3
    assert quality.score == pytest.approx(
        np.average(quality.lines, weights=[len(line) + 1 for line in lines])
    )


def test_edge_case_scores_are_in_unit_interval_and_independent_of_adjacent_rows(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "a line\n" * 100_000]
    documents_df = add_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(texts), *reversed(list(enumerate(texts)))]
        ),
        "quality",
    )

    scores = [
        row.score
        for row in score_quality(documents_df, model).select("quality.score").collect()
    ]

    assert all(0 <= score <= 1 for score in scores)
    assert scores == pytest.approx(scores[::-1]) and scores[0] == pytest.approx(
        scores[1]
    )


def test_fits_model_with_no_valid_labels_or_single_class(spark):
    documents_df = create_documents_df(
        spark, [(1, "a text"), (1, "a text"), (2, None), (None, "no id")]
    )

    def fit_and_score(*labels):
        model = fit_quality_model(
            documents_df, spark.createDataFrame(labels, "doc_id long, label int")
        )
        assert score_quality(create_documents_df(spark, []), model).collect() == []
        return [
            row.quality.score for row in score_quality(documents_df, model).collect()
        ]

    assert fit_and_score((1, None), (None, 1), (9, 1)) == [0.5] * 4
    assert min(fit_and_score((1, 1), (1, 1), (2, 1))) > 0.9
