"""Day-ahead GPU demand forecasting per pool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.dates import HOURS_PER_DAY, day_of_hour, hour_start
from rackledger.functions.numeric import clamp_non_negative
from rackledger.models.training import (
    preceding_hours_window,
    fit_linear,
    same_hour_window,
    split_train_test,
)
from rackledger.usage.capacity import hourly_demand

_MONDAY, _SATURDAY = 0, 5


def predict_demand(
    usage: DataFrame, pools: DataFrame, usage_span: DataFrame
) -> DataFrame:
    """Return actual, baseline and predicted demand for test hours that also have a value one day earlier.

    A single regression across all pools uses per-pool features lagged by at least a day: yesterday's value, same-hour
    means over the past week and by day type (weekday or weekend), and the expanding mean, which is also the baseline.
    """
    demand = F.col("demand")
    weekday = F.weekday(day_of_hour(F.col("hour")))
    is_weekend = weekday >= _SATURDAY
    features_df = (
        hourly_demand(usage, pools.select("pool_id"))
        .withColumn(
            "baseline", F.avg(demand).over(preceding_hours_window(None, HOURS_PER_DAY))
        )
        .withColumn(
            "yesterday",
            F.max(demand).over(preceding_hours_window(HOURS_PER_DAY, HOURS_PER_DAY)),
        )
        .withColumn("past_week", F.avg(demand).over(same_hour_window(7)))
        .withColumn("like_days", F.avg(demand).over(same_hour_window(14, is_weekend)))
    )
    train_df, test_df = split_train_test(
        features_df.dropna(subset="yesterday"), usage_span, lead_days=1
    )

    baseline = F.col("baseline")
    yesterday = F.col("yesterday")
    day_interactions = [
        yesterday * (weekday == day).cast("int") for day in (_MONDAY, _SATURDAY)
    ]
    features = [
        baseline,
        yesterday,
        F.col("past_week"),
        F.coalesce("like_days", "past_week"),
        *day_interactions,
    ]
    # Downweight the largest pools so they don't dominate the fit.
    predicted = (
        baseline
        if train_df.isEmpty()
        else fit_linear(train_df, features, demand, weight=1 / (1 + baseline))
    )
    return test_df.select(
        "pool_id",
        hour_start(F.col("hour")).alias("hour_start"),
        demand.alias("actual_gpus"),
        baseline.alias("baseline_gpus"),
        clamp_non_negative(predicted).alias("predicted_gpus"),
    )
