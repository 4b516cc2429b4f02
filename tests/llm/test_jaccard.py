"""Tests that the filtered Jaccard join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from rackledger.llm import jaccard, shingles
from rackledger.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from rackledger.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from rackledger.llm.queries import near_duplicate_groups, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    compute_brute_force_components,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    get_shingles,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(
        NEAR_DUPLICATE_GROUPS_SQL, read_table(spark, data_dir, "documents")
    )

    assert expected["doc_id"] != expected["component_id"]
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("width", "percent", "hot_shingles", "task_links"),
    [(4, 85, 2000, 10_000), (1, 60, 1, 50)],
)
def test_clusters_and_chains_near_threshold_match_brute_force(
    spark, monkeypatch, width, percent, hot_shingles, task_links
):
    monkeypatch.setattr(jaccard, "_LINKS_PER_TASK", task_links)
    monkeypatch.setattr(shingles, "_MAX_HOT_SHINGLES", hot_shingles)
    rng = random.Random(width)
    original = generate_random_text(rng, 90)
    chain = [generate_random_text(rng, 70)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 1, 1, 2])))
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(200)
    ] + chain
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 7)))
        for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "set_id", "size", "label", "component_id"
    )

    assert to_sorted_tuples(
        jaccard_components(documents_df, width, percent)
    ) == compute_brute_force_components(texts, width, percent)


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(0, 8))) for _ in range(200)
    ]

    members_df, pairs_df = jaccard_join(
        create_documents_df(spark, texts), words=1, percent=60, orders=4
    )

    sets = {
        set_id: get_shingles(texts[doc_id], 1)
        for set_id, doc_id in to_sorted_tuples(members_df, "set_id", "doc_id")
    }
    assert len(sets) == len({get_shingles(text, 1) for text in texts})
    all_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert to_sorted_tuples(pairs_df) == [pair for pair in all_pairs if pair[2] >= 0.6]


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    comparison_counts = []
    original_links = jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda pairs_df, *args: comparison_counts.append(pairs_df.count())
        or original_links(pairs_df, *args),
    )
    rng = random.Random(0)
    original = generate_random_text(rng, 150)
    texts = [f"{apply_random_edits(rng, original, 1)} copy{i}" for i in range(1500)]

    assert set(
        to_sorted_tuples(
            jaccard_components(create_documents_df(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert sum(comparison_counts) < 8 * len(texts)


def test_dedup_keeps_one_row_per_component_with_inclusive_threshold(spark):
    def make_text(start: int, shingle_count: int) -> str:
        return " ".join(f"w{start + n}" for n in range(shingle_count + 4))

    at_threshold = [(1, make_text(0, 20)), (2, make_text(0, 16).upper())]
    below_threshold = [(3, make_text(100, 19)), (4, make_text(100, 15))]
    edge_case_rows = [(5, "twice"), (5, "twice"), (None, "twice"), (6, ""), (7, None)]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, at_threshold + below_threshold + edge_case_rows),
        "rows",
        "document",
    )

    deduplicated_df = drop_near_duplicates(documents_df)

    assert deduplicated_df.columns == documents_df.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        1,
        3,
        4,
        5,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []
