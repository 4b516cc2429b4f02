"""Entry points that train a model, write a report on it, and return its results."""

from pyspark.sql import DataFrame, SparkSession

from rackledger.fleet import Fleet
from rackledger.models import profiles
from rackledger.models.breach_risk import predict_breaches
from rackledger.models.demand import predict_demand
from rackledger.models.latency import predict_latency
from rackledger.models.training import classification_scores, regression_errors
from rackledger.service.rules import evaluate_sla
from rackledger.sources.outputs import OutputFolder


def hourly_demand_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return day-ahead GPU demand forecasts per pool for the test period, and write the error metrics."""
    fleet = Fleet.open(spark, data_dir)
    predictions = predict_demand(
        fleet.usage_with_repeats, fleet.pools, fleet.usage_span
    )
    errors = regression_errors(
        predictions, "actual_gpus", model="predicted_gpus", baseline="baseline_gpus"
    )
    OutputFolder.at(spark, output_dir, "models").csv("demand_model_errors", errors)
    return predictions


def latency_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return inference latency predicted from load and hardware for the test period, and write the error metrics."""
    fleet = Fleet.open(spark, data_dir)
    predictions = predict_latency(fleet.usage, fleet.pools, fleet.usage_span)
    errors = regression_errors(
        predictions, "actual_ms", model="predicted_ms", baseline="baseline_ms"
    )
    OutputFolder.at(spark, output_dir, "models").csv("latency_model_errors", errors)
    return predictions


def sla_breach_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return next-hour SLA breach risk per pool for the test period, and write the classification metrics."""
    fleet = Fleet.open(spark, data_dir)
    predictions = predict_breaches(
        evaluate_sla(fleet.usage_with_repeats, fleet.pools, fleet.rules),
        fleet.usage_span,
    )
    scores = classification_scores(
        predictions, "breached", model="risk", baseline="previous_breached"
    )
    OutputFolder.at(spark, output_dir, "models").csv("breach_risk_scores", scores)
    return predictions


def pool_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster pools by daily utilization profile, and write each cluster's mean profile and size."""
    clustered_df = profiles.cluster_profiles(
        profiles.build_daily_profiles(Fleet.open(spark, data_dir).usage), clusters
    )
    summary_df = OutputFolder.at(spark, output_dir, "models").parquet(
        "profile_clusters", profiles.summarize_clusters(clustered_df)
    )
    return profiles.assign_clusters(clustered_df, summary_df)
