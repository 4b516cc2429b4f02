"""Tests for the generic operators, checked against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rackledger.operators.components import connected_components
from rackledger.operators.joins import with_totals
from rackledger.operators.running import exact_quantile, with_running_counts
from rackledger.operators.sampling import stratified_sample
from rackledger.operators.series import fit_line, extrapolate_line
from rackledger.operators.spans import merge_spans
from rackledger.session import temporary_settings
from tests.support import rows_of, to_sorted_tuples

MANY_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def test_running_counts_and_quantiles_are_exact_across_partitions(spark):
    rng = random.Random(1)
    group_sizes = {"hot": 900, "cold": 3, "single": 1, None: 40}
    rows = [
        (key, value / 7, rng.randint(1, 5))
        for key, size in group_sizes.items()
        for value in range(size)
    ]

    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        ranked_df = with_running_counts(
            create_df(spark, rows, "key", "value", "n"), ["key"], ["value"], ["n"]
        )
        quantiles = dict(
            to_sorted_tuples(
                ranked_df.groupBy("key").agg(
                    exact_quantile("value", "n", 0.3).alias("q")
                )
            )
        )

    assert ranked_df.count() == len(rows)
    for row in rows_of(ranked_df):
        group = [(value, n) for key, value, n in rows if key == row["key"]]
        assert row["n_before"] == sum(n for value, n in group if value < row["value"])
        assert row["n_total"] == sum(n for _, n in group)
    for group_key in group_sizes:
        values = [value for key, value, n in rows if key == group_key for _ in range(n)]
        assert quantiles[group_key] == pytest.approx(np.quantile(values, 0.3))


def test_totals_treat_null_as_a_key(spark):
    df = create_df(spark, [("a", 1), ("a", 2), (None, 4), (None, 8)], "key", "n")

    assert to_sorted_tuples(with_totals(df, ["key"], all=F.sum("n")), "n", "all") == [
        (1, 3),
        (2, 3),
        (4, 12),
        (8, 12),
    ]
    assert set(to_sorted_tuples(with_totals(df, [], all=F.sum("n")), "all")) == {(15,)}


def test_spans_merge_when_nested_duplicated_or_within_max_gap(spark):
    spans = [
        ("a", 0, 10),
        ("a", 1, 2),
        ("a", 12, 13),
        ("a", 16, 16),
        ("a", 16, 16),
        ("b", 11, 11),
    ]

    merged_df = merge_spans(
        create_df(spark, spans, "key", "lo", "hi"),
        ["key"],
        "lo",
        "hi",
        2,
        F.count("*").alias("n"),
    )

    assert to_sorted_tuples(merged_df) == [
        ("a", 0, 13, 3),
        ("a", 16, 16, 2),
        ("b", 11, 11, 1),
    ]


def test_connected_components_of_chain_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    star_edges = [("hub", f"h{i}") for i in range(200)]
    sparse_edges = [
        (f"s{rng.randrange(150)}", f"s{rng.randrange(150)}") for _ in range(90)
    ]
    edges = chain_edges + star_edges + sparse_edges + [("loop", "loop")]
    expected: set[frozenset] = set()
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in expected if component & edge}
        expected = expected - overlapping | {frozenset(edge.union(*overlapping))}

    labels = to_sorted_tuples(connected_components(create_df(spark, edges, "a", "b")))

    assert len(labels) == sum(map(len, expected))
    assert {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    } == expected


@pytest.fixture(scope="module")
def population():
    distinct_rows = [("large", i) for i in range(4000)]
    return [*distinct_rows, *[("large", -1)] * 2000, *[(None, 7)] * 3, (None, None)]


@pytest.fixture(scope="module")
def sample(spark, population):
    return to_sorted_tuples(
        stratified_sample(
            create_df(spark, population, "stratum", "value"), ["stratum"], 200
        )
    )


class TestStratifiedSample:
    def test_downsamples_large_stratum_and_keeps_all_rows_of_small_stratum(
        self, sample
    ):
        assert Counter(
            (stratum, size, weight) for stratum, _, size, weight in sample
        ) == {
            ("large", 6000, 30.0): 200,
            (None, 4, 1.0): 4,
        }

    def test_samples_without_replacement(self, population, sample):
        assert Counter(row[:2] for row in sample) <= Counter(population)

    def test_samples_uniformly_including_duplicate_rows(self, sample):
        values = [value for stratum, value, *_ in sample if stratum == "large"]
        bucket_counts = Counter(value // 2000 for value in values)

        assert all(45 <= bucket_counts[bucket] <= 88 for bucket in (-1, 0, 1))

    def test_is_independent_of_row_order_and_partitioning(
        self, spark, population, sample
    ):
        reordered_df = create_df(
            spark, population[::-1], "stratum", "value"
        ).repartition(5)

        assert (
            to_sorted_tuples(stratified_sample(reordered_df, ["stratum"], 200))
            == sample
        )


@pytest.mark.parametrize(
    "values", [[5.0], [1.0, 3.0], [4.0, 1.0, 7.0, 2.0, 9.0], [9.0, 5.0, 1.0]]
)
def test_extrapolation_matches_least_squares_fit_clamped_at_zero(spark, values):
    coefficients = np.polyfit(
        range(1, len(values) + 1), values, min(1, len(values) - 1)
    )

    (projected,) = (
        spark.range(1)
        .select(extrapolate_line(fit_line(F.lit(values)), F.lit(2)))
        .first()
    )

    assert projected == pytest.approx(max(0, np.polyval(coefficients, len(values) + 2)))
