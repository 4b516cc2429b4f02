"""Entry points for utilization and capacity reports."""

from pyspark.sql import DataFrame, SparkSession

from rackledger.fleet import Fleet
from rackledger.usage import capacity, sketches


def pool_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pool count, GPU count and annual run rate by team, GPU model and pool size."""
    return capacity.run_rate(Fleet.open(spark, data_dir).pools)


def daily_capacity_and_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installed GPUs and peak concurrent demand per day, region and GPU model."""
    fleet = Fleet.open(spark, data_dir)
    return capacity.capacity_and_peak(
        fleet.usage_with_repeats, fleet.pools, fleet.usage_span
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 of utilization, latency and queue time per team, by month and overall."""
    return sketches.estimate_metric_quantiles(Fleet.open(spark, data_dir).usage)


def approx_active_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active pools for each product, per day and over the trailing 30 days."""
    return sketches.estimate_active_pools(Fleet.open(spark, data_dir).usage)


def period_end_load(
    spark: SparkSession, data_dir: str, closing_days: int = 3
) -> DataFrame:
    """Return each team's month-end and quarter-end load relative to its baseline."""
    fleet = Fleet.open(spark, data_dir)
    return capacity.period_end_load(fleet.usage_with_repeats, fleet.pools, closing_days)
