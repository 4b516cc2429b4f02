"""Entry points for cost reports and cost attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.costs import attribution, chargeback, commitments, efficiency, periods
from rackledger.fleet import Fleet
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.workspace import materialize


def _allocation_basis(fleet: Fleet) -> DataFrame:
    return attribution.build_allocation_basis(
        fleet.ledger_charges, fleet.usage, fleet.pools
    )


def usage_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each ledger line from its invoice month to the months of its usage period."""
    return periods.restate_by_usage_month(Fleet.open(spark, data_dir).ledger)


def invoice_vs_usage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost by invoice month and usage month to explain discrepancies between reports for the same month."""
    return periods.compare_invoice_and_usage_months(
        Fleet.open(spark, data_dir).ledger_charges
    )


def cost_split_direct_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each team's monthly cost into direct, shared and unattributable."""
    fleet = Fleet.open(spark, data_dir)
    return attribution.split_by_class(fleet.ledger, fleet.pools)


def allocation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each product's shared cost is to the choice of allocation key."""
    fleet = Fleet.open(spark, data_dir)
    return attribution.compare_allocation_keys(_allocation_basis(fleet))


def unattributable_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger lines that need manual attribution to CSV, with the reasons."""
    fleet = Fleet.open(spark, data_dir)
    lines = attribution.find_unattributable_lines(fleet.ledger, fleet.pools)
    return OutputFolder.at(spark, output_dir, "costs").csv(
        "unattributable_costs", lines
    )


def unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly unit cost, with month-over-month cost and volume ratios."""
    fleet = Fleet.open(spark, data_dir)
    return efficiency.compute_cost_per_unit(fleet.ledger_charges, fleet.usage)


def loaded_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly unit cost including allocated shared cost, which is its break-even price."""
    fleet = Fleet.open(spark, data_dir)
    monthly_usage = materialize(efficiency.aggregate_monthly_usage(fleet.usage))
    allocation = attribution.allocate_shared_cost(
        attribution.build_allocation_basis(
            fleet.ledger_charges, monthly_usage, fleet.pools
        )
    )
    return efficiency.compute_loaded_cost_per_unit(allocation, monthly_usage)


def cost_driver_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each team's monthly cost change into demand, efficiency, procurement mix and rate effects."""
    fleet = Fleet.open(spark, data_dir)
    return efficiency.decompose_cost_change(
        fleet.ledger_charges, fleet.usage, fleet.pools
    )


def billed_vs_metered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each line's billed GPU hours with telemetry."""
    fleet = Fleet.open(spark, data_dir)
    return efficiency.check_billed_hours(fleet.charges, fleet.usage_with_repeats)


def billed_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pool's hours were billed at the rate recorded in the inventory."""
    fleet = Fleet.open(spark, data_dir)
    return efficiency.check_billed_rates(fleet.charges, fleet.pools)


def daily_idle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cost of each pool's idle GPUs."""
    fleet = Fleet.open(spark, data_dir)
    return efficiency.compute_idle_cost(fleet.ledger_charges, fleet.usage, fleet.pools)


def procurement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commitment coverage of GPU hours and the unused share of committed hours, per month and team."""
    return commitments.compute_commitment_coverage(
        Fleet.open(spark, data_dir).billing, "team_id"
    )


def contract_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's utilization and its savings against on-demand pricing for the hours used."""
    return commitments.compute_contract_utilization(Fleet.open(spark, data_dir).billing)


def contract_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the teams that must renegotiate together because they share contracts."""
    return commitments.group_teams_by_shared_contracts(
        Fleet.open(spark, data_dir).pools
    )
