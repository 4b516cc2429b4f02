"""Build a prioritized action plan from each pool's savings options.

A pool's options overlap: a trimmed GPU hour can't also be bought at a lower rate. To avoid double counting, only
the best option is selected for each pool, with savings expressed as a share of its billed cost.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import get_active_pools
from rackledger.functions.numeric import clamp_non_negative
from rackledger.operators.running import with_running_counts
from rackledger.savings.commitments import DEMAND_SCENARIOS
from rackledger.savings.options import HORIZON_DAYS, savings_until
from rackledger.savings.sizing import capacity_risk
from rackledger.service.rules import with_rule
from rackledger.sources.workspace import materialize

_RISK_LEVELS = ["low", "medium", "high"]


def _preconditions() -> Column:
    action = F.col("action")
    contract = F.col("contract_id")
    return (
        F.when(
            action == "trim",
            "allocation follows demand and keeps the spare capacity of the service rule",
        )
        .when(
            action == "migrate",
            F.format_string("workload benchmarked on %s", "target_model"),
        )
        .when(
            action == "relocate",
            F.format_string("cards booked and data copied in %s", "target_regions"),
        )
        .when(
            action == "cancel",
            F.format_string("cancellation fee of contract %s approved", contract),
        )
        .otherwise(F.format_string("notice given before contract %s renews", contract))
    )


def _build_pool_context(
    sizing: DataFrame,
    migrations: DataFrame,
    placement: DataFrame,
    pools_with_rules: DataFrame,
) -> DataFrame:
    """Join each active pool and its SLA rule to its ``needs`` by scenario and its migration and relocation targets.

    Excludes pools that provide redundancy for a critical service in another region, as they may be needed for failover.
    """
    requirements = sizing.groupBy("pool_id").agg(
        F.max("daily_cost_usd").alias("daily_cost_usd"),
        F.map_from_entries(
            F.collect_list(F.struct("scenario", F.struct("peak_gpus", "needed_gpus")))
        ).alias("needs"),
    )
    cost_sort_key = F.struct(
        F.col("target_unit_cost_usd") / F.col("current_unit_cost_usd"), "target_model"
    )
    models = migrations.groupBy("pool_id").agg(
        F.min(cost_sort_key)["target_model"].alias("target_model")
    )
    targets = F.collect_set(F.when(F.col("decision") == "move", F.col("target_region")))
    regions = placement.groupBy("pool_id").agg(
        F.bool_or(F.col("decision") == "redundancy").alias("redundant"),
        F.array_join(F.sort_array(targets), ", ").alias("target_regions"),
    )
    return (
        pools_with_rules.join(requirements, "pool_id")
        .join(regions.filter("NOT redundant"), "pool_id")
        .join(models, "pool_id", "left")
    )


def plan_actions(
    options: DataFrame,
    sizing: DataFrame,
    migrations: DataFrame,
    placement: DataFrame,
    pools: DataFrame,
    rules: DataFrame,
    span: DataFrame,
    scenarios: Mapping[str, float] = DEMAND_SCENARIOS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each pool's best action with positive net savings. ``priority`` 1 has the highest net savings.

    Savings accrue until the end of the horizon or the pool's end date, whichever is earlier. ``capacity_risk`` is
    based on the GPUs remaining after the action. An action holds in a scenario if net savings stay positive and
    enough GPUs remain; higher demand reduces trim savings. Service risk rises one level, up to high, for each of:
    a hardware or region change, a P1 service, and a capacity risk.
    """
    action = F.col("action")
    share = F.col("saved_share")
    cost = F.col("implementation_cost_usd")
    savings_end = F.least("end_date", F.col("last_day") + horizon_days)

    def get_capacity_risk(scenario: str) -> Column:
        requirement = F.col("needs")[scenario]
        return capacity_risk(
            requirement["peak_gpus"], requirement["needed_gpus"], F.col("gpus_after")
        )

    def is_viable(scenario: str) -> Column:
        adjusted_share = F.when(
            action == "trim", clamp_non_negative(1 - (1 - share) * scenarios[scenario])
        ).otherwise(share)
        return (get_capacity_risk(scenario) == "none") & (
            savings_until(savings_end, adjusted_share) > cost
        )

    risk_factors = (
        action.isin("migrate", "relocate"),
        F.col("priority_tier").eqNullSafe("P1"),
        get_capacity_risk("base") != "none",
    )
    risk_index = F.least(
        sum(factor.cast("int") for factor in risk_factors), F.lit(len(_RISK_LEVELS) - 1)
    )
    pools_with_rules = with_rule(
        get_active_pools(pools, span).withColumn("day", F.col("last_day")), rules
    )
    savings_window = Window.partitionBy("pool_id").orderBy(
        F.desc("net_savings_usd"), "action"
    )
    actions = materialize(
        options.join(
            _build_pool_context(sizing, migrations, placement, pools_with_rules),
            "pool_id",
        )
        .withColumn("savings_usd", savings_until(savings_end, share))
        .withColumn("net_savings_usd", F.col("savings_usd") - cost)
        .withColumn("choice", F.row_number().over(savings_window))
        .filter((F.col("choice") == 1) & (F.col("net_savings_usd") > 0))
        .select(
            *("action", "pool_id", "team_id"),
            F.coalesce("business_owner", "team_id", F.lit("unassigned")).alias("owner"),
            *(
                "daily_cost_usd",
                share,
                "gpus_after",
                "savings_usd",
                cost,
                "net_savings_usd",
            ),
            _preconditions().alias("preconditions"),
            F.col("last_day").alias("window_start"),
            "ready_date",
            F.lit(_RISK_LEVELS)[risk_index].alias("service_risk"),
            get_capacity_risk("base").alias("capacity_risk"),
            *(
                is_viable(scenario).alias(f"holds_in_{scenario}")
                for scenario in scenarios
            ),
        )
    )
    with_sort_key = actions.withColumns(
        {"best_first": -F.round("net_savings_usd", 2), "actions": F.lit(1)}
    )
    ranked = with_running_counts(
        with_sort_key, [], ["best_first", "pool_id"], ["actions"]
    )
    return ranked.select(
        (F.col("actions_before") + 1).alias("priority"), *actions.columns
    )
