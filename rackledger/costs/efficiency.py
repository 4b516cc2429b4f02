"""Cost joined with telemetry: unit cost, cost change decomposition, idle cost and billing reconciliation.

Both sides are aggregated to one row per pool and month, or pool and day, before they are joined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.cleaning.billing import has_valid_period
from rackledger.costs.periods import (
    PERIOD_COLUMNS,
    aggregate_daily_cost,
    aggregate_monthly_cost,
    period_days,
    split_by_month,
)
from rackledger.functions.dates import HOURS_PER_DAY, day_of_hour, month_label
from rackledger.functions.numeric import (
    clamp,
    zero_if_null,
    positive_or_null,
    safe_divide,
    zero_if_negligible,
    total,
)
from rackledger.operators.series import preceding_months_window
from rackledger.schema import CAPACITY_CHARGES

# Absolute tolerance for comparing billed and metered hours.
HOURS_TOLERANCE = 0.5
# Relative tolerance for comparing billed and agreed charges, since rates and amounts are rounded.
RATE_TOLERANCE = 0.01

_POOL_MONTH = ["usage_month", "pool_id"]


def compute_cost_per_unit(ledger: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute monthly cost per request, job or thousand pages. A pool's cost is split evenly over its usage rows."""
    group_keys = ["team_id", "product_id", "workload_type", "volume_unit"]
    pool_usage = (
        usage.filter(F.col("timestamp_utc").isNotNull())
        .groupBy(*_POOL_MONTH, *group_keys)
        .agg(
            F.count("*").alias("rows"),
            F.sum(positive_or_null("business_volume")).alias("volume"),
        )
        .withColumn("pool_rows", F.sum("rows").over(Window.partitionBy(*_POOL_MONTH)))
    )
    prev_month_window = preceding_months_window(group_keys, "usage_month")
    return (
        pool_usage.join(aggregate_monthly_cost(ledger, "pool_id"), _POOL_MONTH, "left")
        .groupBy("usage_month", *group_keys)
        .agg(
            total(F.col("cost_usd") * F.col("rows") / F.col("pool_rows")).alias(
                "cost_usd"
            ),
            total("volume").alias("business_volume"),
        )
        .withColumns(
            {
                "cost_per_unit_usd": safe_divide("cost_usd", "business_volume"),
                "cost_ratio": safe_divide(
                    "cost_usd", F.sum("cost_usd").over(prev_month_window)
                ),
                "volume_ratio": safe_divide(
                    "business_volume", F.sum("business_volume").over(prev_month_window)
                ),
            }
        )
    )


def aggregate_monthly_usage(usage: DataFrame) -> DataFrame:
    """Aggregate usage by month, product and unit, keeping the earliest timestamp and summing positive values."""
    measures = ("allocated_gpu_count", "active_gpu_count", "business_volume")
    return usage.groupBy("usage_month", "product_id", "volume_unit").agg(
        F.min("timestamp_utc").alias("timestamp_utc"),
        *(F.sum(positive_or_null(name)).alias(name) for name in measures),
    )


def compute_loaded_cost_per_unit(allocation: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute each product's monthly unit cost, with and without its allocated shared cost.

    Volumes in different units aren't additive, so a product's cost is split across units by active GPU hours.
    Cost in a month with no active hours stays on a row with a null unit.
    """
    product_month_keys = ["usage_month", "product_id"]
    usage_by_unit = (
        usage.groupBy(*product_month_keys, "volume_unit")
        .agg(
            total(positive_or_null("active_gpu_count")).alias("gpu_hours"),
            total(positive_or_null("business_volume")).alias("business_volume"),
        )
        .withColumn(
            "share",
            F.try_divide(
                "gpu_hours",
                F.sum("gpu_hours").over(Window.partitionBy(*product_month_keys)),
            ),
        )
        .dropna(subset="share")
    )
    share = F.coalesce("share", F.lit(1.0))
    return (
        allocation.dropna(subset="product_id")
        .join(usage_by_unit, product_month_keys, "left")
        .select(
            *product_month_keys,
            "volume_unit",
            zero_if_null("business_volume").alias("business_volume"),
            (F.col("direct_usd") * share).alias("direct_usd"),
            (F.col("total_usd") * share).alias("loaded_usd"),
        )
        .withColumn("direct_per_unit_usd", safe_divide("direct_usd", "business_volume"))
        .withColumn("loaded_per_unit_usd", safe_divide("loaded_usd", "business_volume"))
    )


def decompose_cost_change(
    ledger: DataFrame, usage: DataFrame, pools: DataFrame
) -> DataFrame:
    """Decompose each team's month-over-month cost change into four additive effects.

    Demand: change in active hours. Efficiency: change in allocated hours per active hour. Mix: hours shifting
    between procurement models. Rate: the residual, which is the change in hourly price within each model.
    """
    pool_hours = (
        usage.groupBy(*_POOL_MONTH)
        .agg(
            F.sum("allocated_gpu_count").alias("held"),
            F.sum("active_gpu_count").alias("active"),
        )
        .filter((F.col("held") > 0) & (F.col("active") > 0))
    )
    measures = ["cost_usd", "held", "active"]
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    cost, allocated, active = map(F.col, measures)
    prev_model_rate = F.col("old_model_rate")
    prev_month_model_window = preceding_months_window(
        ["team_id", "procurement_model"], "usage_month"
    )
    monthly_totals = (
        pool_hours.join(aggregate_monthly_cost(ledger, "pool_id"), _POOL_MONTH)
        .join(pools.select("pool_id", "team_id", "procurement_model"), "pool_id")
        .groupBy("team_id", "procurement_model", "usage_month")
        .agg(*sum_exprs)
        .withColumn(
            "old_model_rate", F.max(cost / allocated).over(prev_month_model_window)
        )
        .groupBy("team_id", "usage_month")
        .agg(
            *sum_exprs,
            total(allocated * prev_model_rate).alias("at_old_rates"),
            total(allocated, prev_model_rate.isNull()).alias("new_model_hours"),
        )
        .withColumns(
            {
                f"old_{name}": F.max(name).over(
                    preceding_months_window(["team_id"], "usage_month")
                )
                for name in measures
            }
        )
    )

    prev_cost, prev_allocated, prev_active = (F.col(f"old_{name}") for name in measures)
    prev_rate = prev_cost / prev_allocated
    cost_at_prev_rates = F.col("at_old_rates") + F.col("new_model_hours") * prev_rate
    demand_effect = (active - prev_active) * prev_cost / prev_active
    effects = {
        "demand_usd": demand_effect,
        "efficiency_usd": (allocated - prev_allocated) * prev_rate - demand_effect,
        "mix_usd": cost_at_prev_rates - allocated * prev_rate,
        "rate_usd": cost - cost_at_prev_rates,
    }
    return monthly_totals.filter(prev_cost.isNotNull()).select(
        "team_id",
        "usage_month",
        prev_cost.alias("previous_cost_usd"),
        cost,
        *(zero_if_negligible(effect).alias(name) for name, effect in effects.items()),
    )


def check_billed_hours(charges: DataFrame, usage: DataFrame) -> DataFrame:
    """Reconcile each capacity line's billed GPU hours with the metered hours for its pool and period."""
    lines = charges.filter(
        F.col("charge_type").isin(*CAPACITY_CHARGES) & has_valid_period()
    ).dropna(subset="pool_id")
    daily_usage = (
        usage.groupBy("pool_id", "hour")
        .agg(F.max("allocated_gpu_count").alias("cards"))
        .groupBy("pool_id", day_of_hour(F.col("hour")).alias("day"))
        .agg(F.sum("cards").alias("metered"), F.count("cards").alias("reported"))
        .withColumn("usage_month", month_label("day"))
    )
    # Deduplicate periods so each is metered once, and include the month in the join key to limit fan-out.
    period_usage = (
        split_by_month(lines.select("pool_id", *PERIOD_COLUMNS).distinct())
        .join(daily_usage, _POOL_MONTH)
        .filter(F.col("day").between(*map(F.col, PERIOD_COLUMNS)))
        .groupBy("pool_id", *PERIOD_COLUMNS)
        .agg(
            F.sum("metered").alias("metered_gpu_hours"),
            F.sum("reported").alias("reported_hours"),
        )
    )

    excess = F.col("billed_gpu_hours") - F.col("metered_gpu_hours")
    verdict = (
        F.when(excess.isNull(), "unknown")
        .when(F.col("reported_hours") < F.col("period_hours"), "incomplete")
        .when(excess > HOURS_TOLERANCE, "overbilled")
        .when(excess < -HOURS_TOLERANCE, "underbilled")
        .otherwise("match")
    )
    return (
        lines.join(period_usage, ["pool_id", *PERIOD_COLUMNS], "left")
        .select(
            "billing_line_id",
            "pool_id",
            "billed_gpu_hours",
            zero_if_null("metered_gpu_hours").alias("metered_gpu_hours"),
            zero_if_null("reported_hours").alias("reported_hours"),
            (period_days().cast("bigint") * HOURS_PER_DAY).alias("period_hours"),
        )
        .withColumn("verdict", verdict)
    )


def check_billed_rates(charges: DataFrame, pools: DataFrame) -> DataFrame:
    """Compare the billed amount with the expected amount at the agreed rate, per pool and invoice month."""
    hours = F.col("billed_gpu_hours")
    net_cost = F.col("net_cost_usd")
    excess = F.col("excess_usd")
    tolerance = RATE_TOLERANCE * F.abs("agreed_usd")
    verdict = (
        F.when(excess.isNull(), "unknown")
        .when(excess > tolerance, "overcharged")
        .when(excess < -tolerance, "undercharged")
        .otherwise("match")
    )
    return (
        charges.filter(
            F.col("charge_type").isin(*CAPACITY_CHARGES)
            & hours.isNotNull()
            & net_cost.isNotNull()
        )
        .groupBy("pool_id", "invoice_month")
        .agg(
            F.sum(hours).alias("billed_gpu_hours"), F.sum(net_cost).alias("billed_usd")
        )
        .join(pools.select("pool_id", "effective_hourly_rate_usd"), "pool_id", "left")
        .withColumn("agreed_usd", hours * positive_or_null("effective_hourly_rate_usd"))
        .withColumn("excess_usd", F.col("billed_usd") - F.col("agreed_usd"))
        .withColumn("verdict", verdict)
    )


def compute_idle_cost(
    ledger: DataFrame, usage: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute each pool's daily total and idle GPU cost. Days without telemetry are treated as unknown, not idle."""
    daily_usage = usage.groupBy("pool_id", "day").agg(
        F.count("active_gpu_count").alias("measured_rows"),
        F.avg("active_gpu_count").alias("mean_active"),
    )
    busy_share = clamp(F.col("mean_active") / positive_or_null("gpu_count"), 0.0, 1.0)
    return (
        aggregate_daily_cost(ledger.filter(F.col("pool_id").isNotNull()), ["pool_id"])
        .join(daily_usage, ["pool_id", "day"], "left")
        .join(pools.select("pool_id", "gpu_count"), "pool_id", "left")
        .select(
            "pool_id",
            "day",
            "cost_usd",
            "measured_rows",
            busy_share.alias("busy_share"),
        )
        .fillna(0, "measured_rows")
        .withColumn("idle_cost_usd", F.col("cost_usd") * (1 - F.col("busy_share")))
    )
