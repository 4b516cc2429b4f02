"""Predict the probability that a pool breaches its latency or queue limit in the next hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.dates import HOURS_PER_DAY, hour_start
from rackledger.functions.numeric import clamp, has_multiple_values
from rackledger.models.training import (
    preceding_hours_window,
    fit_logistic,
    same_hour_window,
    split_train_test,
)
from rackledger.service.compliance import is_sla_breach
from rackledger.service.rules import SLA_LIMITS


def _aggregate_hourly_breaches(sla_results: DataFrame) -> DataFrame:
    """Aggregate ``breached``, ``load`` and ``pressure`` (log of metric-to-limit ratio) per pool and evaluated hour."""
    limit_ratio = F.greatest(
        *(F.try_divide(value, limit) for value, limit in SLA_LIMITS.values())
    )
    return (
        sla_results.filter(is_sla_breach().isNotNull())
        .groupBy("pool_id", "hour")
        .agg(
            F.bool_or(is_sla_breach()).alias("breached"),
            F.log(clamp(F.coalesce(F.max(limit_ratio), F.lit(1.0)), 0.1, 10.0)).alias(
                "pressure"
            ),
            clamp(
                F.coalesce(F.max("gpu_utilization_pct") / 100, F.lit(0.5)), 0.0, 1.0
            ).alias("load"),
        )
    )


def predict_breaches(sla_results: DataFrame, usage_span: DataFrame) -> DataFrame:
    """Return the outcome and predicted ``risk`` for test hours where that hour and the previous have SLA results.

    Features cover the pool's recent metric-to-limit ratios, load and breach rates, using earlier hours only.
    Falls back to the pool's historical breach rate unless the training set contains both classes.
    """
    breached = F.col("breached").cast("int")
    last_hour_window = preceding_hours_window(1, 1)
    last_day_window = preceding_hours_window(HOURS_PER_DAY, 1)
    past_week_window = same_hour_window(7)
    lag_features = {
        "previous_breached": F.max("breached").over(last_hour_window),
        "previous_pressure": F.max("pressure").over(last_hour_window),
        "previous_load": F.max("load").over(last_hour_window),
        "recent_pressure": F.avg("pressure").over(preceding_hours_window(3, 1)),
        "daily_rate": F.avg(breached).over(last_day_window),
        "overall_rate": F.avg(breached).over(preceding_hours_window(None, 1)),
    }
    features_df = (
        _aggregate_hourly_breaches(sla_results)
        .withColumns(lag_features)
        .withColumn(
            "usual_pressure",
            F.coalesce(F.avg("pressure").over(past_week_window), "recent_pressure"),
        )
        .dropna(subset="previous_breached")
    )
    train_df, test_df = split_train_test(
        features_df.drop("pressure", "load"), usage_span
    )

    (has_both_classes,) = train_df.agg(has_multiple_values("breached")).first()
    features = [F.col(name) for name in (*lag_features, "usual_pressure")]
    risk = (
        fit_logistic(train_df, features, breached)
        if has_both_classes
        else F.col("overall_rate")
    )
    return test_df.select(
        "pool_id",
        hour_start(F.col("hour")).alias("hour_start"),
        "breached",
        "previous_breached",
        risk.alias("risk"),
    )
