"""Tests that the models beat their baselines on holdout weeks, avoid data leakage and are deterministic."""

import numpy as np
import pandas as pd
import pytest

from rackledger.models import queries
from rackledger.session import temporary_settings
from rackledger.sources.csv import read_csv
from tests.support import assert_same_rows, rows_of, run_reference_sql, to_sorted_tuples
from tests.tables import at, pool_row, read_rows, rule_row, usage_row

TEST_PERIOD_FILTER = (
    "hour_start::DATE > (SELECT max(hour_start)::DATE FROM result) - 56"
)
LAST_HOUR = "2024-02-29T23:00:00Z"


def get_model_and_baseline_metrics(
    spark, output_dir, name: str, metric: str
) -> tuple[float, float]:
    rows = rows_of(read_csv(spark, str(output_dir / f"{name}.csv")))
    metric_by_method = {row["method"]: float(row[metric]) for row in rows}
    return metric_by_method["model"], metric_by_method["baseline"]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.astype(float).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.fixture
def changed_from(data_dir, folder_of):
    """Return a factory that copies the model inputs, overriding the given usage values from a cutoff timestamp onward."""

    def build(cutoff: str, **overrides) -> str:
        def is_at_or_after_cutoff(row):
            timestamp = pd.to_datetime(
                row["timestamp_utc"], utc=True, format="ISO8601", errors="coerce"
            )
            return timestamp >= pd.Timestamp(cutoff)

        usage_rows = read_rows(data_dir, "resource_usage")
        for row in usage_rows:
            if (row["timestamp_utc"] or "")[:7] >= cutoff[:7] and is_at_or_after_cutoff(
                row
            ):
                row.update(
                    {
                        column: value
                        for column, value in overrides.items()
                        if (row[column] or "")[:1].isdigit()
                    }
                )
        static_tables = {
            name: read_rows(data_dir, name)
            for name in ("resource_inventory", "team_sla")
        }
        return folder_of(resource_usage=usage_rows[::-1], **static_tables)

    return build


def test_demand_model_beats_pool_mean_baseline_without_leakage(
    spark, data_dir, changed_from, tmp_path
):
    predictions_df = queries.hourly_demand_model(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT pool_id, hour_start, demand AS actual_gpus,
            (SELECT avg(demand) FROM result WHERE pool_id = r.pool_id AND hour_start <= r.hour_start - INTERVAL 1 DAY)
                AS baseline_gpus
        FROM result r
        WHERE {TEST_PERIOD_FILTER} AND (pool_id, hour_start - INTERVAL 1 DAY) IN (SELECT (pool_id, hour_start) FROM result)
    """
    pdf = predictions_df.toArrow().to_pandas()
    model_mae, baseline_mae = (
        (pdf[column] - pdf.actual_gpus).abs().mean()
        for column in ("predicted_gpus", "baseline_gpus")
    )
    perturbed_df = queries.hourly_demand_model(
        spark, changed_from("2024-02-29T00:00:00Z", active_gpu_count="77")
    )

    assert_same_rows(
        predictions_df.drop("predicted_gpus"),
        run_reference_sql("hourly_demand", data_dir, expected_sql),
    )
    assert (
        pdf.predicted_gpus.between(0, 1000).all() and model_mae <= 0.75 * baseline_mae
    )
    assert get_model_and_baseline_metrics(
        spark, tmp_path, "demand_model_errors", "mae"
    ) == pytest.approx((model_mae, baseline_mae))
    assert_same_rows(
        perturbed_df.drop("actual_gpus"), predictions_df.drop("actual_gpus")
    )


def test_latency_model_beats_mean_baseline_without_leakage(
    spark, data_dir, changed_from, tmp_path
):
    predictions_df = queries.latency_model(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT usage_record_id, timestamp_utc, pool_id, p95_latency_ms AS actual_ms,
            avg(p95_latency_ms) FILTER (NOT tested) OVER () AS baseline_ms
        FROM (SELECT *, {TEST_PERIOD_FILTER} AS tested FROM result)
        WHERE workload_type = 'Inference' AND p95_latency_ms IS NOT NULL AND gpu_utilization_pct BETWEEN 0 AND 100
        QUALIFY tested
    """
    pdf = predictions_df.toArrow().to_pandas()
    model_mae, baseline_mae = (
        (pdf[column] - pdf.actual_ms).abs().mean()
        for column in ("predicted_ms", "baseline_ms")
    )
    perturbed_df = queries.latency_model(
        spark, changed_from("2024-01-05T00:00:00Z", p95_latency_ms="7777")
    )

    assert_same_rows(
        predictions_df.drop("predicted_ms"),
        run_reference_sql("usage_facts", data_dir, expected_sql),
    )
    assert (
        pdf.predicted_ms.between(0, 100_000).all() and model_mae <= 0.65 * baseline_mae
    )
    assert get_model_and_baseline_metrics(
        spark, tmp_path, "latency_model_errors", "mae"
    ) == pytest.approx((model_mae, baseline_mae))
    assert_same_rows(perturbed_df.drop("actual_ms"), predictions_df.drop("actual_ms"))


def test_latency_model_learns_the_rarest_of_many_gpu_models(spark, folder_of):
    gpu_models = [f"M{i}" for i in range(80)]
    readings = [(name, hour, 100) for name in gpu_models for hour in (0, 1)] + [
        ("RARE", 0, 900),
        ("RARE", 2000, 900),
    ]
    usage_rows = [
        usage_row(resource_pool_id=name, timestamp_utc=at(hour), p95_latency_ms=ms)
        for name, hour, ms in readings
    ]
    pool_rows = [
        pool_row(resource_pool_id=name, gpu_model=name)
        for name in (*gpu_models, "RARE")
    ]

    predictions_df = queries.latency_model(
        spark, folder_of(resource_usage=usage_rows, resource_inventory=pool_rows)
    )

    assert to_sorted_tuples(predictions_df, "predicted_ms") == [
        (pytest.approx(900, rel=0.02),)
    ]


def test_breach_risk_beats_previous_hour_baseline_without_leakage(
    spark, data_dir, changed_from, tmp_path
):
    predictions_df = queries.sla_breach_risk(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        , hours AS (
            SELECT pool_id, hour_start, bool_or(latency_breach OR queue_breach) IS TRUE AS breached
            FROM result WHERE coalesce(latency_breach, queue_breach) IS NOT NULL GROUP BY ALL
        )
        FROM hours JOIN (
            SELECT pool_id, hour_start + INTERVAL 1 HOUR AS hour_start, breached AS previous_breached FROM hours
        ) USING (pool_id, hour_start) WHERE {TEST_PERIOD_FILTER}
    """
    pdf = predictions_df.toArrow().to_pandas()
    model_auc = roc_auc(pdf.breached, pdf.risk)
    baseline_auc = roc_auc(pdf.breached, pdf.previous_breached)
    perturbed_df = queries.sla_breach_risk(
        spark,
        changed_from(LAST_HOUR, p95_latency_ms="9999", queue_time_seconds="99999"),
    )

    assert_same_rows(
        predictions_df.drop("risk"),
        run_reference_sql("judged_usage", data_dir, expected_sql),
    )
    assert (
        pdf.risk.between(0, 1).all() and model_auc >= 0.85 and model_auc > baseline_auc
    )
    assert get_model_and_baseline_metrics(
        spark, tmp_path, "breach_risk_scores", "roc_auc"
    ) == pytest.approx((model_auc, baseline_auc))
    assert_same_rows(perturbed_df.drop("breached"), predictions_df.drop("breached"))


def test_models_fall_back_without_training_data(spark, folder_of):
    usage_rows = [
        usage_row(timestamp_utc=at(hour), active_gpu_count=hour + 2)
        for hour in (0, 1, 25)
    ]
    input_dir = folder_of(
        resource_usage=usage_rows,
        resource_inventory=[pool_row()],
        team_sla=[rule_row()],
    )

    assert to_sorted_tuples(
        queries.hourly_demand_model(spark, input_dir), "baseline_gpus", "predicted_gpus"
    ) == [(2.5, 2.5)]
    assert (
        to_sorted_tuples(
            queries.latency_model(spark, input_dir), "baseline_ms", "predicted_ms"
        )
        == [(None, None)] * 3
    )
    assert to_sorted_tuples(queries.sla_breach_risk(spark, input_dir), "risk") == [
        (0.0,)
    ]
    assert queries.pool_profile_clusters(spark, input_dir).isEmpty()


def test_clusters_explain_most_variance_regardless_of_partitioning(
    spark, data_dir, tmp_path
):
    profiles_sql = """
        SELECT pool_id, list(mean ORDER BY hour) AS profile
        FROM (
            SELECT pool_id, hour(hour_start) AS hour, avg(gpu_utilization_pct) AS mean FROM result
            WHERE pool_id IS NOT NULL AND hour_start IS NOT NULL AND gpu_utilization_pct BETWEEN 0 AND 100 GROUP BY ALL
        )
        GROUP BY ALL HAVING count(*) = 24 ORDER BY pool_id
    """
    points = np.array(
        run_reference_sql("usage_facts", data_dir, profiles_sql)["profile"].to_pylist()
    )

    clusters_df = queries.pool_profile_clusters(spark, data_dir, str(tmp_path))
    pdf = clusters_df.toArrow().to_pandas().sort_values("pool_id")
    centroids = np.array(
        [points[pdf.cluster == label].mean(axis=0) for label in pdf.cluster]
    )

    assert set(pdf.cluster) == set(range(6))
    assert list(pdf.mean_utilization_pct) == pytest.approx(points.mean(axis=1))
    assert list(pdf.distance) == pytest.approx(
        np.linalg.norm(points - centroids, axis=1)
    )
    min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    assert list(pdf.distance) == pytest.approx(
        min_distances
    ), "a converged fit leaves no pool nearer to another centre"
    assert (pdf.distance**2).sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    written_df = spark.read.parquet(str(tmp_path / "profile_clusters.parquet"))
    assert (
        dict(to_sorted_tuples(written_df, "cluster", "pools"))
        == pdf.cluster.value_counts().to_dict()
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(queries.pool_profile_clusters(spark, data_dir), clusters_df)


def test_pools_with_identical_profiles_form_one_cluster(spark, folder_of):
    usage_rows = [
        usage_row(resource_pool_id=pool, timestamp_utc=at(hour))
        for pool in "ABC"
        for hour in range(24)
    ]

    clusters_df = queries.pool_profile_clusters(
        spark, folder_of(resource_usage=usage_rows)
    )

    assert to_sorted_tuples(clusters_df, "cluster", "distance") == [(0, 0.0)] * 3
