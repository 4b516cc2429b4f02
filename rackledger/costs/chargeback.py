"""Team chargeback, with shared cost and unused commitment cost reallocated by usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.costs.attribution import (
    SHARED_CLASSES,
    add_cost_class,
    get_cost_driver_usage,
)
from rackledger.costs.periods import (
    aggregate_monthly_cost,
    prorate_to_month,
    split_by_month,
)
from rackledger.functions.numeric import clamp_non_negative, zero_if_negligible, total
from rackledger.operators.joins import with_totals
from rackledger.operators.reshape import union_by_name
from rackledger.schema import CAPACITY_CHARGES, UNUSED_COMMITMENT
from rackledger.sources.workspace import materialize

_AMOUNT_COLUMNS = (
    "direct_usd",
    "shared_usd",
    "commitment_shift_usd",
    "unattributable_usd",
)


def _compute_commitment_shifts(billing: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute each team's usage-weighted share of idle cost minus its billed idle cost, per contract and month.

    The ledger's commitment charges already include idle cost, so it is only reallocated and the shifts sum to zero.
    """
    charge_type = F.col("charge_type")
    hours = prorate_to_month("billed_gpu_hours")
    is_memo = charge_type == UNUSED_COMMITMENT
    lines = add_cost_class(billing, pools).filter(
        (F.col("cost_class") == "direct") & F.col("contract_id").isNotNull()
    )
    team_totals = (
        split_by_month(lines)
        .groupBy("contract_id", "usage_month", "team_id")
        .agg(
            total(prorate_to_month("net_cost_usd"), is_memo).alias("idle"),
            zero_if_negligible(
                clamp_non_negative(
                    total(hours, charge_type.isin(*CAPACITY_CHARGES))
                    - total(hours, is_memo)
                )
            ).alias("used"),
        )
    )
    with_contract_totals = with_totals(
        team_totals,
        ["contract_id", "usage_month"],
        all_idle=F.sum("idle"),
        all_used=F.sum("used"),
    )
    shift = F.col("all_idle") * F.try_divide("used", "all_used") - F.col("idle")
    return with_contract_totals.select(
        "usage_month", "team_id", shift.alias("shift_usd")
    )


def compute_team_chargeback(
    billing: DataFrame, ledger: DataFrame, usage: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute each team's monthly chargeback. The total reconciles with the ledger.

    Shared cost is allocated by active GPU hours. In months with no active hours, it stays with the billed team.
    """
    cost_class = F.col("cost_class")
    team_hours = get_cost_driver_usage(usage).filter(
        F.col("team_id").isNotNull() & (F.col("active_gpu_count") > 0)
    )
    team_hours = team_hours.groupBy("usage_month", "team_id").agg(
        F.sum("active_gpu_count").alias("hours")
    )
    costs = aggregate_monthly_cost(
        add_cost_class(ledger, pools), "team_id", "cost_class"
    )
    team_totals = materialize(
        union_by_name([costs, team_hours, _compute_commitment_shifts(billing, pools)])
        .groupBy("usage_month", "team_id")
        .agg(
            total("hours").alias("hours"),
            total("cost_usd", cost_class == "direct").alias("direct_usd"),
            total("cost_usd", cost_class.isin(*SHARED_CLASSES)).alias("own_shared_usd"),
            zero_if_negligible(total("shift_usd")).alias("commitment_shift_usd"),
            total("cost_usd", cost_class == "unattributable").alias(
                "unattributable_usd"
            ),
        )
    )
    shared_cost = F.coalesce(
        F.col("all_shared") * F.try_divide("hours", "all_hours"), "own_shared_usd"
    )
    return (
        with_totals(
            team_totals,
            ["usage_month"],
            all_shared=F.sum("own_shared_usd"),
            all_hours=F.sum("hours"),
        )
        .withColumn("shared_usd", shared_cost)
        .select(
            "usage_month",
            "team_id",
            *_AMOUNT_COLUMNS,
            sum(map(F.col, _AMOUNT_COLUMNS)).alias("total_usd")
        )
    )
