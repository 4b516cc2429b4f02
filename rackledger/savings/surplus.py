"""Surplus capacity analysis. Low utilization alone does not imply achievable savings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.events.scopes import get_scoped_events, with_open_events
from rackledger.functions.dates import HOURS_PER_DAY, day_of_hour
from rackledger.functions.numeric import (
    clamp_non_negative,
    zero_if_null,
    positive_or_null,
    total,
)
from rackledger.schema import CRITICAL_TIER, QUEUED_WORKLOADS, STANDBY_ROLES
from rackledger.sources.workspace import materialize
from rackledger.usage.capacity import HARDWARE_KEYS

# While one of these events is active, recent usage is not representative of a pool's capacity needs.
BLOCKING_EVENT_TYPES = ("Launch", "Campaign", "Migration", "Capacity")


def compute_pool_surplus(
    evaluated_usage: DataFrame, pools: DataFrame, events: DataFrame
) -> DataFrame:
    """Return measured pools with their GPU hours beyond active use and required headroom, and a release ``verdict``.

    'failover', 'critical' and 'event' pools must keep their surplus. For other pools it is 'achievable' if the
    capacity is on-demand, and otherwise 'committed' (paid for regardless of usage).
    """
    usable_gpus = F.col("allocated_gpu_count") * (
        1 - zero_if_null("min_spare_capacity_pct") / 100
    )
    pool_usage = (
        evaluated_usage.dropna(
            subset=["timestamp_utc", "allocated_gpu_count", "active_gpu_count"]
        )
        .groupBy("pool_id")
        .agg(
            F.sum(clamp_non_negative(usable_gpus - F.col("active_gpu_count"))).alias(
                "surplus_gpu_hours"
            ),
            F.sum("allocated_gpu_count").alias("allocated_gpu_hours"),
            F.avg("allocated_gpu_count").alias("mean_allocated_gpus"),
            F.bool_or(F.col("priority_tier") == CRITICAL_TIER).alias("critical"),
            F.max("timestamp_utc").alias("last_seen"),
        )
    )
    blocking_events = get_scoped_events(events).filter(
        F.col("event_type").isin(*BLOCKING_EVENT_TYPES)
    )
    verdict = (
        F.when(F.col("failover_role").isin(*STANDBY_ROLES), "failover")
        .when(F.col("critical"), "critical")
        .when(F.col("open_events") > 0, "event")
        .when(F.col("procurement_model") == "OnDemand", "achievable")
        .otherwise("committed")
    )
    pools_with_usage = materialize(pool_usage.join(pools, "pool_id"))
    return with_open_events(
        pools_with_usage, "last_seen", blocking_events, ["pool_id"]
    ).withColumn("verdict", verdict)


def price_surplus(surplus: DataFrame, ledger: DataFrame) -> DataFrame:
    """Price the output of ``compute_pool_surplus`` at each pool's effective rate and add its billed cost.

    Each amount counts toward at most one of ``achievable_usd`` and ``committed_usd``.
    """
    billed_costs = ledger.groupBy("pool_id").agg(
        F.sum("net_cost_usd").alias("billed_usd")
    )
    theoretical_savings = zero_if_null(
        F.col("surplus_gpu_hours") * positive_or_null("effective_hourly_rate_usd")
    )
    return surplus.join(billed_costs, "pool_id", "left").select(
        "pool_id",
        "surplus_gpu_hours",
        zero_if_null("billed_usd").alias("billed_usd"),
        theoretical_savings.alias("theoretical_usd"),
        "verdict",
        F.when(F.col("verdict") == "achievable", theoretical_savings)
        .otherwise(0.0)
        .alias("achievable_usd"),
        F.when(F.col("verdict") == "committed", theoretical_savings)
        .otherwise(0.0)
        .alias("committed_usd"),
    )


def simulate_peak_shaving(evaluated_usage: DataFrame) -> DataFrame:
    """Return the daily peak per region and GPU model, before and after shifting interruptible workloads off-peak."""
    active_gpus = F.col("active_gpu_count")
    is_movable = F.coalesce(
        F.col("workload_type").isin(*QUEUED_WORKLOADS) & F.col("interruptible_allowed"),
        F.lit(False),
    )
    min_achievable_peak = F.greatest(F.max("fixed"), F.sum("work") / HOURS_PER_DAY)
    return (
        evaluated_usage.filter(active_gpus > 0)
        .dropna(subset=["timestamp_utc", "inventory_rows"])
        .groupBy(*HARDWARE_KEYS, "hour")
        .agg(
            F.sum(active_gpus).alias("work"),
            total(active_gpus, is_movable).alias("movable"),
            total(active_gpus, ~is_movable).alias("fixed"),
        )
        .groupBy(*HARDWARE_KEYS, day_of_hour(F.col("hour")).alias("day"))
        .agg(
            F.sum("work").alias("total_gpu_hours"),
            F.sum("movable").alias("movable_gpu_hours"),
            F.max("work").alias("peak_before_gpus"),
            F.least(min_achievable_peak, F.max("work")).alias("peak_after_gpus"),
        )
    )
