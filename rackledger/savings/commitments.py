"""Commitment sizing: find the lowest-cost split between committed and on-demand capacity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import is_in_service
from rackledger.functions.numeric import (
    clamp_non_negative,
    clamp,
    zero_if_null,
    positive_or_null,
    total,
)
from rackledger.operators.joins import with_scalars
from rackledger.operators.reshape import explode_scenarios
from rackledger.schema import COMMITTED_MODELS
from rackledger.usage.capacity import HARDWARE_KEYS, concurrent_demand

# Multiplier applied to hourly demand in each scenario.
DEMAND_SCENARIOS = {"low": 0.8, "base": 1.0, "high": 1.3}


def _price_factors(pools: DataFrame) -> DataFrame:
    """Return one row of reserved and savings plan rates as fractions of list price, or 1 if the fleet has none."""
    rate = F.col("effective_hourly_rate_usd")
    list_price = F.col("hourly_list_price_usd")

    def price_ratio(procurement_model: str) -> Column:
        is_eligible = (
            (F.col("procurement_model") == procurement_model)
            & (rate > 0)
            & (list_price > 0)
        )
        return F.coalesce(
            F.try_divide(total(rate, is_eligible), total(list_price, is_eligible)),
            F.lit(1.0),
        )

    return pools.agg(
        price_ratio("Reserved").alias("reserved_factor"),
        price_ratio("SavingsPlan").alias("plan_factor"),
    )


def with_optimal_commitment(
    hourly_demand: DataFrame,
    keys: Sequence[str],
    demand_col: str,
    unit_cost_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the smallest integer level that minimizes commitment cost plus total excess hourly demand.

    Each committed unit costs ``unit_cost_col`` and saves money if used for more than that many hours. The optimum is
    therefore a demand quantile, rounded up or down. Each group has one row per hour, which bounds the window size.
    """
    window = Window.partitionBy(*keys)
    rank = F.row_number().over(window.orderBy(F.desc(demand_col)))
    quantile_floor = F.floor(
        zero_if_null(
            F.max(F.when(F.col("rank") > F.col(unit_cost_col), F.col(demand_col))).over(
                window
            )
        )
    )
    marginal_savings = F.sum(
        clamp(F.col(demand_col) - F.col(output_col), 0.0, 1.0)
    ).over(window)
    return (
        hourly_demand.withColumn("rank", rank)
        .withColumn(output_col, quantile_floor)
        .withColumn(
            output_col,
            F.col(output_col)
            + (marginal_savings > F.col(unit_cost_col)).cast("bigint"),
        )
        .drop("rank")
    )


def _excess_demand(demand: Column, commitment_col: str) -> Column:
    return clamp_non_negative(demand - F.col(commitment_col))


def _reservation_total_cost(reserved_col: str, demand: Column) -> Column:
    """Aggregate a group's cost: reserved GPUs for the full span, plus excess hourly demand at list price."""
    return F.max("price") * (
        F.max(F.col(reserved_col) * F.col("card_cost"))
        + F.sum(_excess_demand(demand, reserved_col))
    )


def filter_rented_pools(pools: DataFrame) -> DataFrame:
    return pools.filter(~F.col("procurement_model").eqNullSafe("Owned")).dropna(
        subset=HARDWARE_KEYS
    )


def summarize_rented_markets(pools: DataFrame, span: DataFrame) -> DataFrame:
    """Return the mean list ``price`` of rented GPUs and the committed ``current_gpus``, per region and model.

    ``card_cost`` is the cost of reserving one GPU for the full span, and ``plan_cost`` is the cost of covering one
    dollar per hour of list-price spend. Both are expressed in hours at list price.
    """
    is_active_commitment = F.col("procurement_model").isin(
        *COMMITTED_MODELS
    ) & is_in_service(F.col("last_day"))
    span_hours = zero_if_null(F.col("last_hour") - F.col("first_hour") + 1)
    return (
        with_scalars(
            with_scalars(filter_rented_pools(pools), span), _price_factors(pools)
        )
        .groupBy(*HARDWARE_KEYS)
        .agg(
            F.avg(positive_or_null("hourly_list_price_usd")).alias("price"),
            total(positive_or_null("gpu_count"), is_active_commitment).alias(
                "current_gpus"
            ),
            F.max(span_hours * F.col("reserved_factor")).alias("card_cost"),
            F.max(span_hours * F.col("plan_factor")).alias("plan_cost"),
        )
        .dropna(subset="price")
    )


def size_reservations(usage: DataFrame, pools: DataFrame, span: DataFrame) -> DataFrame:
    """Return hourly ``demand`` and the optimal ``reserved_gpus`` for each market in ``summarize_rented_markets``."""
    demand = concurrent_demand(usage, filter_rented_pools(pools), HARDWARE_KEYS)
    hourly_demand = (
        summarize_rented_markets(pools, span)
        .join(demand, HARDWARE_KEYS, "left")
        .fillna(0.0, "demand")
    )
    return with_optimal_commitment(
        hourly_demand, HARDWARE_KEYS, "demand", "card_cost", "reserved_gpus"
    )


def recommend_reserved_gpus(sizing: DataFrame) -> DataFrame:
    """Return the optimal reserved GPU count per region and model, with its cost and the all-on-demand baseline."""
    demand = F.col("demand")
    return sizing.groupBy(*HARDWARE_KEYS, "reserved_gpus").agg(
        F.round(F.sum(_excess_demand(demand, "reserved_gpus")), 6).alias(
            "on_demand_hours"
        ),
        _reservation_total_cost("reserved_gpus", demand).alias("best_cost_usd"),
        (F.max("price") * F.sum(demand)).alias("all_on_demand_usd"),
    )


def recommend_savings_plan(sizing: DataFrame) -> DataFrame:
    """Return the optimal hourly spend commitment per region, for demand above reservations across all models."""
    commitment_col = "covered_usd_per_hour"
    uncovered_spend = F.col("leftover")
    hourly_spend = sizing.groupBy("region", "hour").agg(
        F.sum(F.col("price") * _excess_demand(F.col("demand"), "reserved_gpus")).alias(
            "leftover"
        ),
        F.max("plan_cost").alias("plan_cost"),
    )
    return (
        with_optimal_commitment(
            hourly_spend, ["region"], "leftover", "plan_cost", commitment_col
        )
        .groupBy("region", commitment_col)
        .agg(
            (
                F.max(F.col(commitment_col) * F.col("plan_cost"))
                + F.sum(_excess_demand(uncovered_spend, commitment_col))
            ).alias("cost_with_plan_usd"),
            F.sum(uncovered_spend).alias("cost_without_plan_usd"),
        )
    )


def compare_scenarios(
    sizing: DataFrame, scenarios: Mapping[str, float] = DEMAND_SCENARIOS
) -> DataFrame:
    """Compare the cost of current and proposed commitments under each demand scenario."""
    demand = F.col("demand") * F.col("factor")
    return (
        sizing.withColumnRenamed("reserved_gpus", "proposed_gpus")
        .select("*", explode_scenarios(scenarios))
        .groupBy(*HARDWARE_KEYS, "scenario", "current_gpus", "proposed_gpus")
        .agg(
            F.max(demand).alias("peak_gpus"),
            _reservation_total_cost("current_gpus", demand).alias("cost_before_usd"),
            _reservation_total_cost("proposed_gpus", demand).alias("cost_after_usd"),
        )
        .withColumn(
            "still_saves",
            F.round(F.col("cost_before_usd") - F.col("cost_after_usd"), 6) >= 0.01,
        )
    )
