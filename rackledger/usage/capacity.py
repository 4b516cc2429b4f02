"""Installed GPU capacity, run-rate cost and demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackledger.functions.dates import HOURS_PER_DAY, day_of_hour
from rackledger.functions.numeric import (
    clamp_non_negative,
    zero_if_null,
    positive_or_null,
    total,
)
from rackledger.operators.joins import with_scalars
from rackledger.operators.reshape import explode_rows, union_by_name

HOURS_PER_YEAR = HOURS_PER_DAY * 365
LARGE_POOL_GPUS = 24
MEDIUM_POOL_GPUS = 8

# GPUs of the same model in the same region are interchangeable.
HARDWARE_KEYS = ["region", "gpu_model"]


def run_rate(pools: DataFrame) -> DataFrame:
    """Aggregate pool count, GPU count and annual run rate by team, GPU model and pool size."""
    gpu_count = F.col("gpu_count")
    hourly_rate = F.col("effective_hourly_rate_usd")
    pool_size = (
        F.when(gpu_count >= LARGE_POOL_GPUS, "large")
        .when(gpu_count >= MEDIUM_POOL_GPUS, "medium")
        .otherwise("small")
    )
    return pools.groupBy("team_id", "gpu_model", pool_size.alias("pool_size")).agg(
        F.count("*").alias("pools"),
        F.sum(gpu_count).alias("gpus"),
        F.avg(hourly_rate).alias("avg_rate_usd"),
        F.sum(gpu_count * hourly_rate * HOURS_PER_YEAR).alias("annual_run_rate_usd"),
    )


def pool_demand(active_gpus: Column | str = "active_gpu_count") -> Column:
    """Return an aggregate expression for a pool's peak active GPU count, clamped to be non-negative."""
    return clamp_non_negative(F.max(active_gpus))


def hourly_demand(usage: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute ``demand`` per ``hour`` for each known pool, joined with the pool's attributes."""
    peaks = usage.groupBy("pool_id", "hour").agg(pool_demand().alias("demand"))
    return peaks.dropna().join(pools, "pool_id")


def concurrent_demand(
    usage: DataFrame, pools: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum pool ``demand`` by ``keys`` and ``hour``. Hours are pivoted so that each day is shuffled as one row."""
    hour_of_day = F.col("hour_of_day")
    midnight = F.col("midnight")
    active_gpus = F.col("active_gpu_count")
    peaks = {
        f"demand_{hour}": pool_demand(F.when(hour_of_day == hour, active_gpus))
        for hour in range(HOURS_PER_DAY)
    }
    return (
        usage.withColumn("hour_of_day", F.pmod("hour", F.lit(HOURS_PER_DAY)))
        .groupBy("pool_id", (F.col("hour") - hour_of_day).alias("midnight"))
        .agg(*(peak.alias(name) for name, peak in peaks.items()))
        .join(pools, "pool_id")
        .groupBy(*keys, midnight)
        .agg(F.array(*map(F.sum, peaks)).alias("demands"))
        .select(*keys, midnight, F.posexplode("demands").alias("hour_of_day", "demand"))
        .dropna(subset="demand")
        .select(*keys, (midnight + hour_of_day).alias("hour"), "demand")
    )


def _daily_installed_capacity(pools: DataFrame, date_range: DataFrame) -> DataFrame:
    """Count pools and GPUs in service per day, using a running sum of deltas to avoid a row per pool and day."""
    service_start = F.greatest("start_date", "first_day")
    service_end = F.least("end_date", "last_day")
    gpu_count = zero_if_null(positive_or_null("gpu_count"))
    deltas = explode_rows(
        [
            {"day": service_start, "pools": 1, "cards": gpu_count},
            {"day": service_end + 1, "pools": -1, "cards": -gpu_count},
        ]
    )
    running_window = Window.partitionBy(*HARDWARE_KEYS).orderBy("day")
    return (
        with_scalars(pools, date_range)
        .filter(
            (F.col("start_date") <= F.col("last_day")) & (service_start <= service_end)
        )
        .select(*HARDWARE_KEYS, deltas)
        .groupBy(*HARDWARE_KEYS, "day")
        .agg(F.sum("pools").alias("pools"), F.sum("cards").alias("cards"))
        .withColumns(
            {
                "pools": F.sum("pools").over(running_window),
                "cards": F.sum("cards").over(running_window),
                "until": F.lead("day").over(running_window) - 1,
            }
        )
        .filter(F.col("pools") > 0)
        .select(
            *HARDWARE_KEYS,
            "pools",
            "cards",
            F.explode(F.sequence("day", "until")).alias("day"),
        )
    )


def capacity_and_peak(
    usage: DataFrame, pools: DataFrame, date_range: DataFrame
) -> DataFrame:
    """Compute installed GPUs, peak demand and the earliest peak hour per day, region and GPU model."""
    hour = F.col("hour")
    peak_sort_key = F.struct(
        F.round("demand", 6).alias("gpus"),
        (-F.pmod(hour, F.lit(HOURS_PER_DAY))).cast("int").alias("minus_hour"),
    )
    hourly_df = concurrent_demand(usage, pools, HARDWARE_KEYS).select(
        *HARDWARE_KEYS, day_of_hour(hour).alias("day"), peak_sort_key.alias("peak")
    )
    return (
        union_by_name([_daily_installed_capacity(pools, date_range), hourly_df])
        .groupBy("day", *HARDWARE_KEYS)
        .agg(
            total("pools").alias("pools_in_service"),
            total("cards").alias("installed_gpus"),
            F.max("peak")["gpus"].alias("peak_active_gpus"),
            (-F.max("peak")["minus_hour"]).alias("peak_hour"),
        )
    )


def period_end_load(
    usage: DataFrame, pools: DataFrame, closing_days: int = 3
) -> DataFrame:
    """Compute month-end and quarter-end demand per team and workload as a multiple of baseline demand.

    Each pool's baseline is its own demand on the same weekday outside the closing days, so weekly seasonality and
    pool churn are not mistaken for an increase.
    """
    day = F.col("day")
    hours = F.col("hours")
    baseline = F.col("usual")
    is_ordinary_day = F.datediff(F.last_day(day), day) >= closing_days
    phase = (
        F.when(is_ordinary_day, "ordinary")
        .when(F.month(day) % 3 == 0, "quarter_end")
        .otherwise("month_end")
    )
    weekday_window = Window.partitionBy("pool_id", F.weekday(day))
    baseline_sums = (
        F.sum(F.when(is_ordinary_day, F.col(name))).over(weekday_window)
        for name in ("demand", "hours")
    )
    return (
        hourly_demand(usage, pools)
        .groupBy(
            "pool_id",
            "team_id",
            "workload_type",
            day_of_hour(F.col("hour")).alias("day"),
        )
        .agg(F.count("*").alias("hours"), F.sum("demand").alias("demand"))
        .withColumn("usual", F.try_divide(*baseline_sums))
        .groupBy("team_id", "workload_type", phase.alias("phase"))
        .agg(
            F.sum(hours).alias("pool_hours"),
            F.sum("demand").alias("gpu_hours"),
            total(hours, baseline.isNotNull()).alias("compared_hours"),
            F.try_divide(
                total("demand", baseline.isNotNull()), F.sum(hours * baseline)
            ).alias("load_index"),
        )
    )
