"""Forecast the monthly cost of renewing expiring commitments, letting them lapse, or resizing them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import get_active_pools
from rackledger.forecast.trends import HORIZONS, MONTHLY_GROWTH, explode_horizons
from rackledger.functions.dates import (
    HOURS_PER_DAY,
    days_in_month,
    hour_number,
    hour_start,
    month_number,
)
from rackledger.functions.numeric import (
    clamp_non_negative,
    zero_if_null,
    zero_if_negligible,
)
from rackledger.operators.joins import with_scalars
from rackledger.operators.reshape import explode_rows, explode_scenarios
from rackledger.savings.commitments import (
    summarize_rented_markets,
    filter_rented_pools,
    with_optimal_commitment,
)
from rackledger.schema import COMMITTED_MODELS
from rackledger.sources.workspace import materialize
from rackledger.usage.capacity import HARDWARE_KEYS, concurrent_demand


def _locked_gpus(
    pools: DataFrame, terms: DataFrame, last_month: DataFrame
) -> DataFrame:
    """Count the GPUs still committed per region, GPU model and horizon, including those with an unknown term end."""
    committed_pools = get_active_pools(pools, last_month).filter(
        F.col("procurement_model").isin(*COMMITTED_MODELS)
    )
    return (
        explode_horizons(committed_pools.join(terms, "contract_id", "left"), HORIZONS)
        .filter(F.col("term_end").isNull() | (F.col("term_end") >= F.col("first_day")))
        .groupBy(*HARDWARE_KEYS, "horizon")
        .agg(F.sum("gpu_count").alias("locked_gpus"))
    )


def forecast_procurement(
    usage: DataFrame,
    pools: DataFrame,
    terms: DataFrame,
    span: DataFrame,
    growth: Mapping[str, float] = MONTHLY_GROWTH,
) -> DataFrame:
    """Forecast cost and idle commitment per region, GPU model, scenario, strategy and month.

    Each month uses the last observed month's hourly demand, scaled by scenario growth and month length. Resizing is
    optimized for the 'base' scenario, so the other scenarios show the cost of misestimating growth.
    """
    first_hour = F.greatest(
        "first_hour", hour_number(F.date_trunc("month", hour_start(F.col("last_hour"))))
    )
    last_month = span.withColumns(
        {"first_hour": first_hour, "last_period": month_number("last_day")}
    )
    last_month = materialize(last_month.drop("first_day"))
    recent_usage = with_scalars(usage, last_month).filter(
        F.col("hour") >= F.col("first_hour")
    )
    demand = concurrent_demand(recent_usage, filter_rented_pools(pools), HARDWARE_KEYS)
    hourly_demand = (
        summarize_rented_markets(pools, last_month)
        .join(demand, HARDWARE_KEYS, "left")
        .fillna(0.0, "demand")
    )

    horizon = F.col("horizon")
    held_gpus = F.col("held_gpus")
    locked_gpus = zero_if_null("locked_gpus")
    demand_by_horizon = explode_horizons(
        with_scalars(hourly_demand, last_month).dropna(subset="last_period"), HORIZONS
    )
    base_forecast = demand_by_horizon.withColumn(
        "expected", F.col("demand") * F.pow(float(growth.get("base", 1)), horizon)
    )
    strategies = {
        "renew": F.col("current_gpus"),
        "lapse": locked_gpus,
        "resize": F.greatest(locked_gpus, "best_gpus"),
    }

    scaled_demand = F.col("demand") * F.pow("factor", horizon)
    observed_hours = F.max(F.col("last_hour") - F.col("first_hour") + 1)
    month_scale = F.max(days_in_month("first_day")) * HOURS_PER_DAY / observed_hours
    on_demand_hours = F.sum(clamp_non_negative(scaled_demand - held_gpus))
    return (
        with_optimal_commitment(
            base_forecast,
            [*HARDWARE_KEYS, "horizon"],
            "expected",
            "card_cost",
            "best_gpus",
        )
        .join(
            _locked_gpus(pools, terms, last_month), [*HARDWARE_KEYS, "horizon"], "left"
        )
        .select("*", explode_scenarios(growth))
        .select(
            "*",
            explode_rows(
                {"strategy": name, "held_gpus": gpus}
                for name, gpus in strategies.items()
            ),
        )
        .groupBy(
            *HARDWARE_KEYS,
            "scenario",
            "strategy",
            "horizon",
            "forecast_month",
            held_gpus
        )
        .agg(
            zero_if_negligible(on_demand_hours * month_scale).alias("on_demand_hours"),
            zero_if_negligible(
                (held_gpus * observed_hours - F.sum(F.least(scaled_demand, held_gpus)))
                * month_scale
            ).alias("idle_gpu_hours"),
            (
                F.max("price")
                * (held_gpus * F.max("card_cost") + on_demand_hours)
                * month_scale
            ).alias("cost_usd"),
        )
    )
