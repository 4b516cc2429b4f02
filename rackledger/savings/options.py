"""Savings options for each active pool, with savings expressed as a share of the pool's billed cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.numeric import (
    clamp_non_negative,
    clamp,
    positive_or_null,
    total,
)
from rackledger.operators.joins import with_scalars
from rackledger.operators.reshape import explode_rows, union_by_name
from rackledger.planning import PlanningTables
from rackledger.schema import COMMITTED_MODELS

HORIZON_DAYS = 365

_OPTION_COLUMNS = [
    "saved_share",
    "gpus_after",
    "ready_date",
    "savings_usd",
    "implementation_cost_usd",
]


def savings_until(end_date: Column, saved_share: Column) -> Column:
    """Return the savings from ``ready_date`` to ``end_date``, accrued at ``saved_share`` of the daily cost."""
    return (
        saved_share
        * F.col("daily_cost_usd")
        * clamp_non_negative(F.datediff(end_date, "ready_date"))
    )


def _select_base_scenario(sizing: DataFrame) -> DataFrame:
    base = sizing.filter(F.col("scenario") == "base")
    return base.select(
        "pool_id", "team_id", "gpu_count", "needed_gpus", "daily_cost_usd"
    )


def _price_actions(
    actions: DataFrame,
    pools: DataFrame,
    planning: PlanningTables,
    span: DataFrame,
    horizon_days: int,
) -> DataFrame:
    """Compute the ready date, savings and implementation cost of actions that reduce cost and have an estimate.

    The 'cancel' and 'expire' actions are also subject to contract terms.
    """
    action = F.col("action")
    term_end = F.col("term_end")
    completion_date = F.date_add("last_day", F.col("duration_days").cast("int"))
    fees = F.when(
        action == "cancel",
        F.col("fee_usd") * (F.col("gpu_count") - F.col("gpus_after")),
    ).otherwise(0.0)
    is_allowed = ((action != "cancel") | (term_end > completion_date)) & (
        (action != "expire") | term_end.isNotNull()
    )
    return (
        with_scalars(planning.with_estimates(actions), span)
        .join(pools.select("pool_id", "contract_id"), "pool_id")
        .join(planning.latest_terms, "contract_id", "left")
        .filter(
            (F.col("daily_cost_usd") > 0)
            & (F.col("saved_share") > 0)
            & is_allowed
            & fees.isNotNull()
        )
        .withColumn(
            "ready_date",
            F.when(action == "expire", F.greatest(completion_date, term_end)).otherwise(
                completion_date
            ),
        )
        .withColumn(
            "savings_usd",
            savings_until(F.col("last_day") + horizon_days, F.col("saved_share")),
        )
        .withColumn("implementation_cost_usd", F.col("engineering_cost_usd") + fees)
        .select("pool_id", "action", *_OPTION_COLUMNS)
    )


def build_pool_options(
    sizing: DataFrame,
    candidates: DataFrame,
    migrations: DataFrame,
    pools: DataFrame,
    planning: PlanningTables,
    span: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build each pool's options from the results of ``size_pools``, ``price_surplus`` and ``find_cheaper_models``.

    An unprotected on-demand pool can 'trim' its idle hours or 'migrate' to another model. A pool under contract can
    downsize to its required GPU count, either early for a fee ('cancel') or at the end of the term ('expire').
    Every pool also has a no-op 'keep' option.
    """
    cost_reduction = 1 - F.col("target_unit_cost_usd") / F.col("current_unit_cost_usd")
    migration_shares = migrations.groupBy("pool_id").agg(
        F.max(cost_reduction).alias("model_share")
    )

    current_gpus = F.col("gpu_count")
    needed_gpus = F.col("needed_gpus")
    is_on_demand = F.col("verdict") == "achievable"
    is_under_contract = (F.col("verdict") == "committed") & F.col(
        "procurement_model"
    ).isin(*COMMITTED_MODELS)
    downsize_spec = (
        F.when(is_under_contract, (current_gpus - needed_gpus) / current_gpus),
        needed_gpus,
    )
    action_specs = {
        "trim": (
            F.when(
                is_on_demand,
                clamp(
                    F.col("achievable_usd") / positive_or_null("billed_usd"), 0.0, 1.0
                ),
            ),
            current_gpus,
        ),
        "migrate": (F.when(is_on_demand, F.col("model_share")), current_gpus),
        "cancel": downsize_spec,
        "expire": downsize_spec,
    }
    base = _select_base_scenario(sizing)
    exploded_actions = explode_rows(
        {"action": name, "saved_share": share, "gpus_after": gpus_after}
        for name, (share, gpus_after) in action_specs.items()
    )
    actions = (
        base.join(candidates, "pool_id")
        .join(pools.select("pool_id", "procurement_model"), "pool_id")
        .join(migration_shares, "pool_id", "left")
        .select(*base.columns, exploded_actions)
    )
    keep_options = base.select(
        "pool_id", F.lit("keep").alias("action"), current_gpus.alias("gpus_after")
    )
    return union_by_name(
        [_price_actions(actions, pools, planning, span, horizon_days), keep_options]
    ).fillna(0.0)


def build_relocation_options(
    sizing: DataFrame,
    placement: DataFrame,
    pools: DataFrame,
    planning: PlanningTables,
    span: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build 'relocate' options from the cross-region moves proposed by ``place_workloads``."""
    current_cost, target_cost = (
        total(F.col("gpus") * F.col(price_col))
        for price_col in ("hourly_price_usd", "target_hourly_price_usd")
    )
    shares = placement.groupBy("pool_id").agg(
        F.round(1 - F.try_divide(target_cost, current_cost), 12).alias("saved_share")
    )
    relocations = _select_base_scenario(sizing).join(shares, "pool_id")
    relocations = relocations.withColumns(
        {"action": F.lit("relocate"), "gpus_after": F.col("gpu_count")}
    )
    return _price_actions(relocations, pools, planning, span, horizon_days)
