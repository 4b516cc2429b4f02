"""Approximate quantiles and distinct counts using fixed-size sketches, which avoid retaining every value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCHED_METRICS = ("gpu_utilization_pct", "p95_latency_ms", "queue_time_seconds")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
TRAILING_DAYS = 30

# A KLL sketch of this size has a normalized rank error below 0.3% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 1024
# 2 ** 14 buckets give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_metric_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate each metric's quantiles per team and month. Monthly sketches are also merged into month 'all'."""
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    return (
        usage.groupBy("team_id", "usage_month")
        .agg(
            *(
                F.kll_sketch_agg_double(metric, _QUANTILE_SKETCH_SIZE).alias(metric)
                for metric in SKETCHED_METRICS
            )
        )
        .dropna(subset="usage_month")
        .unpivot(["team_id", "usage_month"], SKETCHED_METRICS, "metric", "sketch")
        .filter(F.kll_sketch_get_n_double("sketch") > 0)
        .withColumn("usage_month", F.explode(F.array("usage_month", F.lit("all"))))
        .groupBy("team_id", "usage_month", "metric")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .withColumns({name: estimates[index] for index, name in enumerate(QUANTILES)})
        .drop("sketch")
    )


def estimate_active_pools(usage: DataFrame) -> DataFrame:
    """Estimate distinct active pools per product, daily and over a trailing window of merged daily HLL sketches."""
    trailing_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return (
        usage.filter(F.col("active_gpu_count") > 0)
        .dropna(subset=["timestamp_utc", "pool_id"])
        .groupBy("product_id", "day")
        .agg(
            F.count("*").alias("usage_rows"),
            F.hll_sketch_agg("pool_id", _HLL_LG_CONFIG_K).alias("pools"),
        )
        .select(
            "product_id",
            "day",
            "usage_rows",
            F.hll_sketch_estimate("pools").alias("pools_day"),
            F.hll_sketch_estimate(F.hll_union_agg("pools").over(trailing_window)).alias(
                "pools_30d"
            ),
        )
    )
