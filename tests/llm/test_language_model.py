"""Tests that the sharded language model matches a reference Kneser-Ney implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rackledger.llm.language_model import (
    fit_language_model,
    load_language_model,
    score_texts,
)
from rackledger.llm.ngram_counts import estimate_discounts
from rackledger.llm.ngram_tables import hash_tokens
from rackledger.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    add_conflicting_columns,
    words,
)
from tests.support import get_explain_plan, rows_of, to_sorted_tuples

START, END = "\t", "\n"


def get_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + words(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def compute_reference_scores(
    train_texts: list[str | None], texts: list[str | None], order: int
) -> list[float]:
    levels, counts = [], Counter(
        ngram for text in train_texts for ngram in get_ngrams(text, order)
    )
    for length in range(order, 0, -1):
        count_of_counts = Counter(counts.values())
        discounts = [
            0,
            *estimate_discounts([count_of_counts[count] for count in (1, 2, 3, 4)]),
        ]
        context_totals, backoff_mass = defaultdict(int), defaultdict(float)
        for ngram, count in counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
        levels.insert(0, (length, counts, discounts, context_totals, backoff_mass))
        counts = Counter(ngram[1:] for ngram in counts)

    def compute_probability(ngram: tuple) -> float:
        probability = 1 / (len(levels[0][1]) + 1)
        for length, counts, discounts, context_totals, backoff_mass in levels:
            count = counts[ngram[-length:]]
            context = ngram[-length:-1]
            if context in context_totals:
                probability = (
                    count
                    - discounts[min(count, 3)]
                    + backoff_mass[context] * probability
                ) / context_totals[context]
        return probability

    return [
        sum(math.log10(compute_probability(ngram)) for ngram in get_ngrams(text, order))
        for text in texts
    ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([100, 1, 90, 1])
        == (0.5, 1.0, 1.5)
    )


def test_query_matches_reference_models_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    scored_df = language_model_scores(spark, data_dir)
    actual = sorted(rows_of(scored_df), key=lambda row: row["doc_id"])

    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir, "documents")
    }
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    counts = Counter(token for text in train_texts for token in get_ngrams(text, 1))
    total = counts.total()
    for row in actual:
        token_frequencies = [
            counts[token] for token in get_ngrams(texts[row["doc_id"]], 1)
        ]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_frequencies
        )
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_frequencies),
            np.count_nonzero(token_frequencies),
            total,
        )
        assert row["base_score"] == pytest.approx(unigram_score)
    expected = compute_reference_scores(
        train_texts, [texts[doc_id] for doc_id in sorted(texts)], 3
    )
    assert [row["score"] for row in actual] == pytest.approx(expected)
    held_out_rows = [row for row in actual if row["held_out"]]
    assert len(held_out_rows) == len(texts) - len(train_texts)
    assert sum(row["score"] - row["base_score"] for row in held_out_rows) > 0.1 * sum(
        row["n_tokens"] for row in held_out_rows
    )
    assert "Exchange" not in get_explain_plan(scored_df)


@pytest.mark.parametrize("order", [1, 4])
def test_saved_model_with_small_shards_matches_reference_on_edge_case_texts(
    spark, small_dir, tmp_path, order
):
    corpus = [row["text"] for row in read_parquet_rows(small_dir, "documents")]
    train_texts = corpus[:30] + corpus[:3] + EDGE_CASE_TEXTS
    texts = corpus[20:40] + EDGE_CASE_TEXTS
    fit_language_model(
        create_documents_df(spark, train_texts),
        order,
        str(tmp_path / "a model"),
        ngrams_per_shard=600,
    )
    model = load_language_model(spark, str(tmp_path / "a model"))

    scored_df = score_texts(
        add_conflicting_columns(
            create_documents_df(spark, texts), "likelihood", "score"
        ),
        model,
    )

    scores = [
        score
        for _, score in to_sorted_tuples(scored_df.select("doc_id", "likelihood.score"))
    ]
    assert scores == pytest.approx(compute_reference_scores(train_texts, texts, order))

    ids = model.words.get(
        hash_tokens([(text or "").encode() for text in [*train_texts, "unheard-of"]])[0]
    )[:, 0]
    next_token_ids = np.unique(ids)
    continuations = np.column_stack(
        [np.tile(ids[:3], (len(next_token_ids), 1)), next_token_ids]
    ).astype(np.uint32)
    probabilities = model.probabilities(
        continuations.ravel(), np.arange(0, continuations.size + 1, 4)
    )
    assert probabilities[3::4].sum() == pytest.approx(1)


def test_fits_model_on_empty_corpus(spark):
    model = fit_language_model(create_documents_df(spark, []))

    assert score_texts(
        create_documents_df(spark, [(None, "a b")]), model
    ).first().likelihood == (3, 0, 0, 0, 1)
    assert score_texts(create_documents_df(spark, []), model).collect() == []
