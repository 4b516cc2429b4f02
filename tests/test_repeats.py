"""Tests that splitting out duplicate candidates preserves all rows and has no false negatives."""

from pyspark.sql import functions as F

from rackledger.cleaning.queries import clean_usage
from rackledger.operators import repeats
from rackledger.operators.reshape import union_by_name
from tests.support import assert_same_rows, run_reference_sql, to_sorted_tuples


def test_split_finds_all_duplicate_keys_with_few_false_positives(spark):
    duplicates_df = spark.createDataFrame(
        [(key,) for key in [*range(0, 20_000, 100), None, None]], "id bigint"
    )
    df = spark.range(20_000).union(duplicates_df)

    split = repeats.split_duplicate_candidates(df, ["id"])

    unique_keys = set(to_sorted_tuples(split.settled))
    assert not unique_keys & set(to_sorted_tuples(duplicates_df))
    assert len(unique_keys) > 19_500
    assert_same_rows(union_by_name(split), df)


def test_multi_page_filter_has_no_false_negatives(spark):
    split = repeats.split_duplicate_candidates(
        spark.range(30_000).union(spark.range(60_000)), ["id"]
    )

    assert split.rest.filter("id < 30000").count() == 60_000
    assert split.settled.count() > 29_500


def test_cleaning_is_exact_with_undersized_filter(spark, rough_dir, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_FILTER_WORDS", 64)

    assert_same_rows(
        clean_usage(spark, rough_dir), run_reference_sql("clean_usage", rough_dir)
    )


def test_split_finds_duplicate_readings_for_any_count_and_timestamp(spark):
    hourly_readings = [
        (pool, 3600 * hour) for pool in ("A", "B", None) for hour in range(-480, 480)
    ]
    retries = [
        ("A", 3600 * 25 * copies) for copies in range(1, 10) for _ in range(copies)
    ]
    edge_cases = [("B", 90), ("B", -1), ("B", None), (None, None)]
    duplicates = [
        *retries,
        *[("B", 3600 * 23)] * 300,
        ("B", -3600),
        ("B", -7200),
        (None, 0),
        *edge_cases,
        *edge_cases,
    ]
    df = spark.createDataFrame(
        [*hourly_readings, *duplicates, ("A", 90)], "pool string, second bigint"
    )
    df = df.withColumn("at", F.timestamp_seconds("second"))

    split = repeats.split_duplicate_reading_candidates(df, "at", "pool")

    unique_keys = set(to_sorted_tuples(split.settled, "pool", "second"))
    assert not unique_keys & set(duplicates)
    assert len(unique_keys) > 0.9 * len(hourly_readings)
    assert_same_rows(union_by_name(split), df)


def test_split_finds_duplicates_that_overflow_hourly_counter(spark):
    retries_df = spark.range(300_000).select(
        F.timestamp_seconds(F.lit(3600 * 23)).alias("at"), F.lit("A").alias("pool")
    )

    assert (
        repeats.split_duplicate_reading_candidates(
            retries_df, "at", "pool"
        ).rest.count()
        == 300_000
    )
