"""Coverage and utilization of reserved capacity and savings plans, and the teams that share them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.billing import has_valid_period
from rackledger.costs.periods import prorate_to_month, split_by_month
from rackledger.functions.numeric import clamp, percentage, positive_or_null, total
from rackledger.operators.components import connected_components
from rackledger.operators.joins import prepare_skew_join_lookup
from rackledger.schema import CAPACITY_CHARGES, COMMITTED_MODELS, UNUSED_COMMITMENT
from rackledger.sources.workspace import materialize

_HOURS_BY_MODEL = {
    "reserved_hours": "Reserved",
    "savings_plan_hours": "SavingsPlan",
    "on_demand_hours": "OnDemand",
    "owned_hours": "Owned",
}


def _get_capacity_lines(billing: DataFrame) -> DataFrame:
    charge_type = F.col("charge_type")
    lines = billing.filter(charge_type.isin(*CAPACITY_CHARGES, UNUSED_COMMITMENT))
    return lines.withColumn("memo", charge_type == UNUSED_COMMITMENT)


def compute_commitment_coverage(billing: DataFrame, *keys: str) -> DataFrame:
    """Compute hours by procurement model, commitment coverage and unused commitment per usage month and key."""
    hours = prorate_to_month("billed_gpu_hours")
    is_memo = F.col("memo")
    committed_hours = F.col("reserved_hours") + F.col("savings_plan_hours")
    return (
        split_by_month(_get_capacity_lines(billing).filter(has_valid_period()))
        .groupBy("usage_month", *keys)
        .agg(
            *(
                total(hours, ~is_memo & (F.col("procurement_model") == model)).alias(
                    name
                )
                for name, model in _HOURS_BY_MODEL.items()
            ),
            total(hours, is_memo).alias("unused_hours"),
            total(prorate_to_month("net_cost_usd"), is_memo).alias("unused_usd"),
        )
        .withColumn(
            "coverage_pct",
            percentage(committed_hours, committed_hours + F.col("on_demand_hours")),
        )
        .withColumn("unused_pct", percentage("unused_hours", committed_hours))
    )


def compute_contract_utilization(billing: DataFrame) -> DataFrame:
    """Compute each contract's utilization and its savings against the list price of the hours used."""
    is_memo = F.col("memo")
    return (
        _get_capacity_lines(billing)
        .filter(
            F.col("contract_id").isNotNull()
            & F.col("procurement_model").isin(*COMMITTED_MODELS)
        )
        .groupBy("contract_id")
        .agg(
            F.count_distinct("team_id").alias("teams"),
            F.count_distinct("pool_id").alias("pools"),
            total("billed_gpu_hours", ~is_memo).alias("committed_hours"),
            total("billed_gpu_hours", is_memo).alias("unused_hours"),
            total("gross_cost_usd", ~is_memo).alias("list_cost_usd"),
            total("net_cost_usd", ~is_memo).alias("paid_usd"),
        )
        .withColumn(
            "used_share",
            clamp(
                1 - F.col("unused_hours") / positive_or_null("committed_hours"),
                0.0,
                1.0,
            ),
        )
        .withColumn(
            "benefit_usd",
            F.col("list_cost_usd") * F.col("used_share") - F.col("paid_usd"),
        )
    )


def group_teams_by_shared_contracts(pools: DataFrame) -> DataFrame:
    """Group teams into connected components by shared contracts, and compute the size of each group.

    Each team is linked to its contract's minimum ``team_id``. This gives the same components as linking all pairs,
    with only one edge per team and contract.
    """
    team_contracts = pools.dropna(subset=["team_id", "contract_id"]).groupBy(
        "team_id", "contract_id"
    )
    team_contracts = team_contracts.agg(
        total(positive_or_null("gpu_count")).alias("gpus")
    )
    anchors = team_contracts.groupBy("contract_id").agg(
        F.min("team_id").alias("anchor")
    )
    team_contracts = materialize(
        team_contracts.join(
            prepare_skew_join_lookup(anchors, "contract_id"), "contract_id"
        )
    )

    components = connected_components(
        team_contracts.select("team_id", "anchor")
    ).withColumnRenamed("node", "team_id")
    teams = materialize(
        team_contracts.groupBy("team_id")
        .agg(
            F.sum("gpus").alias("gpus"),
            F.count_if(F.col("team_id") == F.col("anchor")).alias("anchored"),
        )
        .join(components, "team_id", "left")
        .withColumn("component", F.coalesce("component", "team_id"))
    )
    groups = teams.groupBy("component").agg(
        F.min("team_id").alias("group_id"),
        F.count("*").alias("group_teams"),
        F.sum("anchored").alias("group_contracts"),
        F.sum("gpus").alias("group_gpus"),
    )
    return (
        teams.select("team_id", "component")
        .join(prepare_skew_join_lookup(groups, "component"), "component")
        .drop("component")
    )
