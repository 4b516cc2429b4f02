"""Entry points for savings analyses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rackledger.fleet import Fleet
from rackledger.planning import PlanningTables
from rackledger.savings import commitments, surplus
from rackledger.savings.migration import find_cheaper_models
from rackledger.savings.options import HORIZON_DAYS
from rackledger.savings.placement import STALE_AFTER_DAYS, place_workloads
from rackledger.savings.review import BILLING_COLUMNS, USAGE_COLUMNS, SavingsReview
from rackledger.savings.sizing import size_pools
from rackledger.schema import BILLING, USAGE
from rackledger.service.rules import evaluate_sla
from rackledger.sources.workspace import materialize_and_cleanup


def _load_sized_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = Fleet.open(spark, data_dir)
    return commitments.size_reservations(
        fleet.usage_with_repeats, fleet.pools, fleet.usage_span
    )


def savings_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each pool's surplus capacity and classify it as achievable savings, committed or required."""
    fleet = Fleet.open(spark, data_dir)
    evaluated_usage = evaluate_sla(fleet.usage, fleet.pools, fleet.rules)
    return surplus.price_surplus(
        surplus.compute_pool_surplus(evaluated_usage, fleet.pools, fleet.events),
        fleet.ledger_charges,
    )


def peak_shifting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily peak reduction from shifting interruptible workloads to off-peak hours."""
    fleet = Fleet.open(spark, data_dir)
    return surplus.simulate_peak_shaving(
        evaluate_sla(fleet.usage, fleet.pools, fleet.rules)
    )


def commitment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reserved GPU count per region and GPU model that minimizes the cost of historical demand."""
    return commitments.recommend_reserved_gpus(_load_sized_demand(spark, data_dir))


def savings_plan_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal savings plan per region for demand that exceeds reserved capacity."""
    return commitments.recommend_savings_plan(_load_sized_demand(spark, data_dir))


def scenario_compare(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, float] = commitments.DEMAND_SCENARIOS,
) -> DataFrame:
    """Compare the savings from resizing commitments across demand scenarios."""
    return commitments.compare_scenarios(_load_sized_demand(spark, data_dir), scenarios)


def gpu_migration_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pool, find a GPU model with enough memory and a lower unit cost in comparable pools."""
    fleet = Fleet.open(spark, data_dir)
    return find_cheaper_models(fleet.usage, fleet.pools)


def pool_capacity_risk(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, float] = commitments.DEMAND_SCENARIOS,
) -> DataFrame:
    """Return the required GPU count, capacity risk and daily cost per active pool and demand scenario."""
    fleet = Fleet.open(spark, data_dir)
    usage = fleet.usage_with_repeats
    ledger = fleet.ledger_charges
    return size_pools(
        usage, ledger, fleet.pools, fleet.rules, fleet.usage_span, scenarios
    )


def cross_region_placement(
    spark: SparkSession,
    data_dir: str,
    planning_dir: str | None = None,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Find the cheapest regions for active pools, subject to data residency, supply and redundancy constraints."""
    fleet = Fleet.open(spark, data_dir)
    planning = PlanningTables(spark, planning_dir or data_dir)
    telemetry = fleet.reported_instants
    return place_workloads(
        telemetry,
        fleet.pools,
        fleet.rules,
        fleet.events,
        planning,
        fleet.usage_span,
        stale_after_days,
    )


def _load_review(
    spark: SparkSession, data_dir: str, planning_dir: str | None, **assumptions
) -> SavingsReview:
    fleet = Fleet.open(spark, data_dir).cleaned_once(
        {USAGE: USAGE_COLUMNS, BILLING: BILLING_COLUMNS}
    )
    return SavingsReview(
        fleet, PlanningTables(spark, planning_dir or data_dir), **assumptions
    )


def action_options(
    spark: SparkSession,
    data_dir: str,
    planning_dir: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Estimate each active pool's savings from downsizing, migrating, or cancelling or not renewing commitments."""
    return materialize_and_cleanup(
        spark,
        lambda: _load_review(
            spark, data_dir, planning_dir, horizon_days=horizon_days
        ).options,
    )


def action_plan(
    spark: SparkSession,
    data_dir: str,
    planning_dir: str | None = None,
    scenarios: Mapping[str, float] = commitments.DEMAND_SCENARIOS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Rank cost-saving actions by net savings, each with its cost, preconditions, owner, window and risks."""
    assumptions = {"scenarios": scenarios, "horizon_days": horizon_days}
    return materialize_and_cleanup(
        spark, lambda: _load_review(spark, data_dir, planning_dir, **assumptions).plan
    )
