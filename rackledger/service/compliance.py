"""SLA compliance checks. Missing telemetry counts as neither a breach nor a pass.

The ``evaluated_usage`` argument is the output of ``evaluate_sla``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.dates import hour_start
from rackledger.functions.numeric import positive_or_null, total
from rackledger.operators.reshape import explode_rows
from rackledger.operators.spans import merge_spans
from rackledger.schema import CRITICAL_TIER
from rackledger.service.rules import SLA_LIMITS


def is_sla_breach() -> Column:
    """Return whether a row breaches its latency or queue time limit, or null if neither can be evaluated."""
    return F.greatest("latency_breach", "queue_breach")


def spare_pct() -> Column:
    """Return a row's spare capacity as a percentage of the pool's GPUs."""
    return F.round(
        100 * (1 - F.col("active_gpu_count") / positive_or_null("gpu_count")), 6
    )


def has_spare_shortfall() -> Column:
    """Return whether a row's spare capacity is below the SLA minimum, or null if it can't be evaluated."""
    return spare_pct() < F.col("min_spare_capacity_pct")


def monthly_compliance(evaluated_usage: DataFrame) -> DataFrame:
    """Count each metric's evaluated and breaching rows and compare availability to target, per SLA rule and month."""
    count_exprs = [
        count_expr
        for metric in SLA_LIMITS
        for count_expr in (
            F.count(f"{metric}_breach").alias(f"{metric}_rows"),
            F.count_if(f"{metric}_breach").alias(f"{metric}_breaches"),
        )
    ]
    availability = F.avg("availability_pct")
    return (
        evaluated_usage.filter(F.col("matching_rules") > 0)
        .groupBy("sla_id", "usage_month")
        .agg(
            F.count("*").alias("usage_rows"),
            *count_exprs,
            availability.alias("availability_pct"),
            (F.count("availability_pct") / F.count("*")).alias("availability_coverage"),
            (F.round(availability, 6) >= F.max("availability_target_pct")).alias(
                "availability_met"
            ),
        )
    )


def find_breach_episodes(evaluated_usage: DataFrame) -> DataFrame:
    """Merge each pool's consecutive breach hours into episodes, with the worst breaching value of each metric."""
    breach_hours = (
        evaluated_usage.filter(is_sla_breach())
        .groupBy("pool_id", F.col("hour").alias("first_hour"))
        .agg(
            F.max(F.when(F.col("latency_breach"), F.col("p95_latency_ms"))).alias(
                "latency"
            ),
            F.max(F.when(F.col("queue_breach"), F.col("queue_time_seconds"))).alias(
                "queue"
            ),
        )
        .withColumn("last_hour", F.col("first_hour"))
    )
    agg_exprs = [
        F.count("*").alias("hours"),
        F.max("latency").alias("max_latency_ms"),
        F.max("queue").alias("max_queue_seconds"),
    ]
    episodes = merge_spans(
        breach_hours, ["pool_id"], "first_hour", "last_hour", 1, *agg_exprs
    )
    return episodes.withColumns(
        {column: hour_start(F.col(column)) for column in ("first_hour", "last_hour")}
    )


def find_breaches(evaluated_usage: DataFrame) -> DataFrame:
    """Return one row per usage record and breached SLA limit."""
    checks = explode_rows(
        {
            "metric": metric,
            "worst_value": F.col(value_col),
            "sla_id": F.col("sla_id"),
            "target": F.col(limit_col),
        }
        for metric, (value_col, limit_col) in SLA_LIMITS.items()
    )
    rows = evaluated_usage.select(
        "pool_id", hour_start(F.col("hour")).alias("hour_start"), checks
    )
    return rows.filter(F.col("worst_value") > F.col("target"))


def worst_breaches(rows: DataFrame) -> DataFrame:
    """Deduplicate ``find_breaches`` output to one alert per pool, hour and metric, keeping the worst value.

    The resulting alerts can be unioned with new breaches and passed in again.
    """
    worst_breach = F.min(
        F.struct(
            (-F.col("worst_value")).alias("descending"),
            "sla_id",
            "worst_value",
            "target",
        )
    )
    alerts = rows.groupBy("pool_id", "hour_start", "metric").agg(
        worst_breach.alias("worst")
    )
    return alerts.select(
        "pool_id",
        "hour_start",
        "metric",
        "worst.worst_value",
        "worst.sla_id",
        "worst.target",
    )


def spare_capacity(evaluated_usage: DataFrame) -> DataFrame:
    """Summarize how often and how far spare capacity fell below the SLA minimum, per pool and month."""
    min_spare_pct = F.col("min_spare_capacity_pct")
    return (
        evaluated_usage.withColumn("spare", spare_pct())
        .dropna(subset=["spare", "min_spare_capacity_pct"])
        .groupBy("pool_id", "usage_month")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(F.col("spare") < min_spare_pct).alias("short_rows"),
            F.min("spare").alias("lowest_spare_pct"),
            F.max(min_spare_pct).alias("required_spare_pct"),
        )
    )


def critical_concentration(evaluated_usage: DataFrame) -> DataFrame:
    """Measure each critical service's monthly dependence on one region or one provider's on-demand capacity."""
    group_keys = ["team_id", "product_id", "usage_month"]
    allocated_gpus = F.col("allocated_gpu_count")
    regional_usage = (
        evaluated_usage.filter(
            (F.col("priority_tier") == CRITICAL_TIER) & (allocated_gpus > 0)
        )
        .groupBy(*group_keys, "region")
        .agg(
            F.sum(allocated_gpus).alias("hours"),
            total(allocated_gpus, F.col("procurement_model") == "OnDemand").alias(
                "on_demand"
            ),
            F.min("cloud_provider").alias("first_provider"),
            F.max("cloud_provider").alias("last_provider"),
        )
    )
    gpu_hours = F.sum("hours")
    on_demand_hours = F.sum("on_demand")
    is_single_provider = F.min("first_provider").eqNullSafe(F.max("last_provider"))
    return regional_usage.groupBy(*group_keys).agg(
        gpu_hours.alias("gpu_hours"),
        F.count("*").alias("regions"),
        (F.max("hours") / gpu_hours).alias("top_region_share"),
        (on_demand_hours / gpu_hours).alias("on_demand_share"),
        (F.count("*") == 1).alias("single_region"),
        ((on_demand_hours == gpu_hours) & is_single_provider).alias(
            "single_on_demand_source"
        ),
    )
