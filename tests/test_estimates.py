"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

from rackledger.audit.queries import audit_sample
from rackledger.schema import USAGE
from rackledger.usage.queries import approx_active_pools, approx_metric_quantiles
from rackledger.usage.sketches import QUANTILES
from tests.support import rows_of, run_reference_sql, to_sorted_tuples
from tests.tables import at, usage_row


def test_quantile_estimates_are_within_one_percent_rank_error(spark, rough_dir):
    exact_sql = """
        SELECT team_id, coalesce(usage_month, 'all') AS month, metric, list(value ORDER BY value) AS ascending
        FROM (FROM result WHERE timestamp_utc IS NOT NULL)
            UNPIVOT (value FOR metric IN (gpu_utilization_pct, p95_latency_ms, queue_time_seconds))
        GROUP BY team_id, metric, ROLLUP (usage_month)
    """
    values_by_key = {
        row[:3]: row[3]
        for row in to_sorted_tuples(
            run_reference_sql("usage_facts", rough_dir, exact_sql)
        )
    }

    estimates = to_sorted_tuples(approx_metric_quantiles(spark, rough_dir))

    assert [row[:4] for row in estimates] == [
        (*key, len(sorted_values)) for key, sorted_values in values_by_key.items()
    ]
    for *key, n, p50, p95, p99 in estimates:
        sorted_values = values_by_key[tuple(key)]
        assert p50 <= p95 <= p99
        for estimate, q in zip((p50, p95, p99), QUANTILES.values()):
            min_rank = max(1, math.floor((q - 0.01) * n))
            max_rank = min(n, math.ceil((q + 0.01) * n))
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def assert_pool_estimates_are_close(spark, data_dir: str) -> None:
    exact_sql = """
        , busy AS (FROM result WHERE day IS NOT NULL AND pool_id IS NOT NULL AND active_gpu_count > 0)
        SELECT product_id, day, count(*) AS usage_rows, count(DISTINCT pool_id) AS today,
            (SELECT count(DISTINCT pool_id) FROM busy
             WHERE product_id IS NOT DISTINCT FROM b.product_id AND b.day - day BETWEEN 0 AND 29) AS lately
        FROM busy b GROUP BY product_id, day
    """
    expected = to_sorted_tuples(run_reference_sql("usage_facts", data_dir, exact_sql))
    found = to_sorted_tuples(approx_active_pools(spark, data_dir))

    assert [row[:3] for row in found] == [row[:3] for row in expected]
    for estimated_row, exact_row in zip(found, expected):
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(estimated_row[3:], exact_row[3:])
        )


def test_pool_estimates_on_dirty_data(spark, rough_dir):
    assert_pool_estimates_are_close(spark, rough_dir)


def test_pool_estimates_when_cardinality_exceeds_exact_sketch_capacity(
    spark, folder_of
):
    first_pool_by_day = {0: 0, 29: 4000, 30: 8000}
    usage = [
        usage_row(resource_pool_id=f"POOL-{pool}", timestamp_utc=at(days=day))
        for day, first_pool in first_pool_by_day.items()
        for pool in range(first_pool, first_pool + 8000)
    ]

    assert_pool_estimates_are_close(spark, folder_of(resource_usage=usage))


def test_audit_sample_contains_unmodified_raw_rows_from_every_stratum(spark, rough_dir):
    raw_usage = run_reference_sql("raw_usage", rough_dir)
    stratum_sizes = Counter(
        to_sorted_tuples(raw_usage, "workload_type", "telemetry_status")
    )

    sample_df = audit_sample(spark, rough_dir)

    assert Counter(to_sorted_tuples(sample_df, *USAGE.columns)) <= Counter(
        to_sorted_tuples(raw_usage)
    )
    assert Counter(
        to_sorted_tuples(
            sample_df, "workload_type", "telemetry_status", "stratum_rows", "weight"
        )
    ) == {
        (*stratum, size, size / min(size, 200)): min(size, 200)
        for stratum, size in stratum_sizes.items()
    }
    for stratum in (stratum for stratum, size in stratum_sizes.items() if size >= 1000):
        population_ids, sampled_ids = (
            sorted(
                row["usage_record_id"]
                for row in rows
                if (row["workload_type"], row["telemetry_status"]) == stratum
            )
            for rows in (rows_of(raw_usage), rows_of(sample_df))
        )
        assert (
            70
            <= sum(
                id_ < population_ids[len(population_ids) // 2] for id_ in sampled_ids
            )
            <= 130
        )
