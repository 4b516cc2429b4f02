"""Tests that jobs shuffle few usage rows and write little data to disk."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from rackledger.catalog import get_all_queries
from rackledger.events import impact
from rackledger.operators.reshape import Parts
from rackledger.session import temporary_settings
from rackledger.sources.folders import write_partitioned
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_executor_metric,
    run_reference_sql,
)
from tests.tables import (
    at,
    billing_row,
    event_row,
    feed_row,
    pool_row,
    rule_row,
    usage_row,
    write_tables,
)

ROWS, ID_BYTES = 2400, 2000
USAGE_ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory) -> str:
    """Write usage with a few duplicates and revisions, and synthetic record IDs long enough to expose any shuffle."""
    rng = random.Random(7)
    pools = [f"POOL-{index}" for index in range(10)]
    usage = [
        usage_row(
            usage_record_id=rng.randbytes(ID_BYTES // 2).hex(),
            timestamp_utc=at(hour),
            resource_pool_id=pool,
        )
        for hour in range(ROWS // len(pools))
        for pool in pools
    ]
    revisions = [
        row | {"usage_record_id": f"FIX-{index}-R"}
        for index, row in enumerate(usage[::200])
    ]
    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        resource_usage=[*usage, *usage[::300], *revisions[3:]],
        cloud_billing=[billing_row(resource_pool_id=pool) for pool in pools],
        resource_inventory=[pool_row(resource_pool_id=pool) for pool in pools],
        team_sla=[rule_row()],
        business_events=[event_row()],
        usage_feed=[
            feed_row(row, delivery)
            for delivery, row in enumerate(revisions[:3], start=1)
        ],
    )


def run_and_assert_no_usage_shuffle(spark, name: str, data_dir: str):
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(get_all_queries()[name](spark, data_dir).toArrow()),
    )
    assert 0 < shuffle_bytes < ROWS * ID_BYTES / 3
    return results[0]


@pytest.mark.parametrize(
    "name",
    [
        "stream_clean_usage",
        "dashboard_star_schema",
        "usage_incremental_merge",
        "event_impact",
        "loaded_unit_cost",
        "clean_with_quarantine",
        "monthly_usage_refresh",
        "action_options",
        "audit_treatment_impact",
        "clean_usage",
        "unit_cost",
        "demand_capacity_scenarios",
        "seasonal_demand_smoothing",
    ],
)
def test_rows_with_unique_keys_are_not_shuffled(spark, heavy_dir, name):
    assert_same_rows(
        run_and_assert_no_usage_shuffle(spark, name, heavy_dir),
        run_reference_sql(name, heavy_dir),
    )


def test_write_partitioned_compacts_unclustered_rows_into_one_file_per_partition(
    spark, tmp_path
):
    parts = Parts(
        settled=spark.range(0, 600, numPartitions=20), rest=spark.range(600, 610)
    )

    write_partitioned(parts, str(tmp_path), "day", F.col("id") % 3)

    written_df = spark.read.parquet(str(tmp_path))
    assert len(written_df.inputFiles()) == 3
    assert_same_rows(written_df.select("id"), spark.range(610))


def assert_compressed_usage(data_dir) -> None:
    part_files = list(data_dir.glob("resource_usage.csv/part-*"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(
            gzip.decompress(path.read_bytes()).decode().splitlines()
        )
    ]
    assert len(rows) == len({row["usage_record_id"] for row in rows}) == ROWS


def test_events_for_other_products_do_not_fragment_daily_aggregates(
    spark, folder_of, monkeypatch
):
    materialized_dfs = []
    original_materialize = impact.materialize
    monkeypatch.setattr(
        impact,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    events = [
        event_row(product_id="PRD-B", start_timestamp_utc=at(hour))
        for hour in range(48)
    ]
    data_dir = folder_of(
        resource_usage=[usage_row(timestamp_utc=at(hour)) for hour in range(48)],
        resource_inventory=[pool_row()],
        business_events=[
            *events,
            event_row(product_id="PRD-A", start_timestamp_utc=at(5)),
        ],
    )

    assert_same_rows(
        get_all_queries()["event_impact"](spark, data_dir),
        run_reference_sql("event_impact", data_dir),
    )
    assert (
        max(df.count() for df in materialized_dfs) == 5
    ), "hours 0 to 3, 4, 5 and 6 to 23, and the second day"


@pytest.mark.parametrize(
    "name",
    [
        "management_review_run",
        "event_adjusted_forecast",
        "action_plan",
    ],
)
def test_planning_does_not_shuffle_usage_rows(spark, heavy_dir, name):
    run_and_assert_no_usage_shuffle(spark, name, heavy_dir)


@pytest.fixture(scope="module")
def hourly_dir(tmp_path_factory) -> str:
    """Write almost three months of hourly usage with a few duplicates and revisions, for pools that resize hourly."""
    pools = [f"POOL-{index}" for index in range(10)]
    usage = [
        usage_row(
            timestamp_utc=at(hour), resource_pool_id=pool, allocated_gpu_count=hour % 25
        )
        for hour in range(USAGE_ROW_COUNT // len(pools))
        for pool in pools
    ]
    revisions = [
        row | {"usage_record_id": f"FIX-{index}-R"}
        for index, row in enumerate(usage[::700])
    ]
    return write_tables(
        tmp_path_factory.mktemp("hourly"),
        resource_usage=[*usage, *usage[::900], *revisions[1:]],
        cloud_billing=[billing_row(resource_pool_id=pool) for pool in pools],
        resource_inventory=[pool_row(resource_pool_id=pool) for pool in pools],
        usage_feed=[feed_row(revisions[0], 1)],
    )


def verify_query_and_measure_metric(
    spark, metric: str, name: str, data_dir: str
) -> int:
    expected = run_reference_sql(name, data_dir)
    return measure_executor_metric(
        spark,
        metric,
        lambda: assert_same_rows(get_all_queries()[name](spark, data_dir), expected),
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_star_schema",
        "loaded_unit_cost",
        "monthly_usage_refresh",
        "audit_treatment_impact",
        "clean_usage",
        "unit_cost",
        "demand_capacity_scenarios",
        "seasonal_demand_smoothing",
    ],
)
def test_shuffle_record_count_is_well_below_usage_row_count(spark, hourly_dir, name):
    assert (
        0
        < verify_query_and_measure_metric(
            spark, "shuffleRecordsWritten", name, hourly_dir
        )
        < USAGE_ROW_COUNT / 3
    )


def test_allocation_and_volumes_share_one_scan_of_cleaned_usage(spark, hourly_dir):
    records_read = verify_query_and_measure_metric(
        spark, "recordsRead", "loaded_unit_cost", hourly_dir
    )

    assert (
        records_read // USAGE_ROW_COUNT == 3
    ), "two passes to find the repeats, and one to sum"


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_write_partitioned_uses_zstd_unless_session_sets_codec(
    spark, tmp_path, settings, codec
):
    with temporary_settings(spark, settings):
        write_partitioned(spark.range(6), str(tmp_path), "day", F.col("id") % 3)

    assert len(list(tmp_path.glob(f"day=*/part-*.{codec}.parquet"))) == 3


@pytest.mark.parametrize(
    "name",
    [
        "management_review_run",
        "action_plan",
    ],
)
def test_planning_does_not_materialize_record_ids(spark, heavy_dir, name):
    bytes_written = measure_executor_metric(
        spark,
        "bytesWritten",
        lambda: get_all_queries()[name](spark, heavy_dir).toArrow(),
    )

    assert 0 < bytes_written < ROWS * ID_BYTES / 3


def measure_event_forecast_shuffle_rows(spark, data_dir: str) -> int:
    forecast = get_all_queries()["event_adjusted_forecast"]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return measure_executor_metric(
            spark, "shuffleRecordsWritten", lambda: forecast(spark, data_dir).toArrow()
        )


def test_usage_is_aggregated_before_non_broadcast_inventory_join(spark, hourly_dir):
    assert (
        0 < measure_event_forecast_shuffle_rows(spark, hourly_dir) < USAGE_ROW_COUNT / 3
    )


def test_empty_days_in_sparse_time_series_are_not_shuffled(spark, folder_of):
    data_dir = folder_of(
        resource_usage=[usage_row(timestamp_utc=at(days=day)) for day in (0, 1000)]
    )

    assert 0 < measure_event_forecast_shuffle_rows(spark, data_dir) < 200


def test_action_options_does_not_materialize_record_or_line_ids(spark, folder_of):
    # The synthetic IDs are long enough that any copy shows up in the bytes written.
    ids = [random.Random(seed).randbytes(ID_BYTES // 2).hex() for seed in range(ROWS)]
    data_dir = folder_of(
        resource_usage=[
            usage_row(usage_record_id=id_, timestamp_utc=at(hour))
            for hour, id_ in enumerate(ids)
        ],
        cloud_billing=[billing_row(billing_line_id=id_) for id_ in ids],
        resource_inventory=[pool_row()],
    )

    assert (
        0
        < verify_query_and_measure_metric(
            spark, "bytesWritten", "action_options", data_dir
        )
        < ROWS * ID_BYTES / 3
    )
