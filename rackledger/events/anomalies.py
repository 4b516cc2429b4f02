"""Detect hourly utilization anomalies against each pool's daily pattern."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.events.scopes import SCOPE_COLUMNS, get_scoped_events, with_open_events
from rackledger.functions.dates import HOURS_PER_DAY, hour_start
from rackledger.sources.workspace import materialize

HISTORY_DAYS = 14
MIN_HISTORY_VALUES = 7


def detect_hourly_anomalies(
    usage: DataFrame, pools: DataFrame, events: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return pool hours whose utilization is more than ``threshold`` standard deviations from the baseline.

    The baseline is the pool's mean for the same hour on the preceding days. ``open_events`` counts the events that
    cover the pool at that hour and might explain the anomaly, excluding events with no end time.
    """
    reading = F.col("gpu_utilization_pct")
    utilization = F.col("utilization_pct")
    history_window = (
        Window.partitionBy("pool_id", F.pmod("hour", F.lit(HOURS_PER_DAY)))
        .orderBy("hour")
        .rangeBetween(-HISTORY_DAYS * HOURS_PER_DAY, -HOURS_PER_DAY)
    )
    anomalies = (
        usage.groupBy("pool_id", "hour")
        .agg(F.max(F.when(reading.between(0, 100), reading)).alias("utilization_pct"))
        .dropna()
        .withColumns(
            {
                "values": F.count(utilization).over(history_window),
                "expected_pct": F.avg(utilization).over(history_window),
                "deviation": F.stddev_samp(utilization).over(history_window),
            }
        )
        .withColumn(
            "z_score", F.try_divide(utilization - F.col("expected_pct"), "deviation")
        )
        .filter(
            (F.col("values") >= MIN_HISTORY_VALUES)
            & (F.round(F.abs("z_score"), 6) > threshold)
        )
        .select(
            "pool_id",
            hour_start(F.col("hour")).alias("hour_start"),
            utilization,
            "expected_pct",
            "z_score",
        )
    )
    enriched_anomalies = materialize(
        anomalies.join(pools.select("pool_id", *SCOPE_COLUMNS), "pool_id")
    )
    bounded_events = get_scoped_events(events).filter(F.col("end").isNotNull())
    return with_open_events(
        enriched_anomalies, "hour_start", bounded_events, ["pool_id", "hour_start"]
    ).drop(*SCOPE_COLUMNS)
