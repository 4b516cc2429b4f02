"""Management review pipeline: attribution, forecasts, a savings plan and headline metrics from one cleaned layer."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.costs.attribution import find_unattributable_lines
from rackledger.costs.chargeback import compute_team_chargeback
from rackledger.costs.periods import aggregate_monthly_cost
from rackledger.fleet import Fleet
from rackledger.forecast import trends
from rackledger.forecast.assumptions import forecast_assumptions
from rackledger.forecast.scenarios import forecast_demand_and_capacity
from rackledger.functions.numeric import total
from rackledger.operators.joins import with_scalars
from rackledger.operators.reconcile import reconcile
from rackledger.operators.reshape import (
    explode_rows,
    with_labels,
    literal_rows,
    union_by_name,
)
from rackledger.planning import PlanningTables
from rackledger.savings.procurement import forecast_procurement
from rackledger.savings.review import USAGE_COLUMNS, SavingsReview
from rackledger.schema import USAGE
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.workspace import run_concurrently, scratch_scope


class _HeadlineMetric(NamedTuple):
    """A metric's name, source table, kind (fact, inference or recommendation) and aggregate expression."""

    name: str
    table: str
    kind: str
    value: Column


def _headline_metrics() -> list[_HeadlineMetric]:
    scenario = F.col("scenario")
    lead_days = F.datediff("ready_date", "last_day")
    is_at_risk = (scenario == "base") & F.col("capacity_risk").isin(
        "overloaded", "thin"
    )
    by_source = {
        ("team_chargeback", "fact"): {"ledger_cost_usd": total("total_usd")},
        ("cost_forecast_scenarios", "inference"): {
            f"forecast_{name}_usd": total("forecast_usd", scenario == name)
            for name in trends.MONTHLY_GROWTH
        },
        ("savings_candidates", "inference"): {
            name: total(name)
            for name in ("theoretical_usd", "achievable_usd", "committed_usd")
        },
        ("pool_capacity_risk", "inference"): {"pools_at_risk": F.count_if(is_at_risk)},
        ("action_plan", "recommendation"): {
            "planned_savings_usd": total("savings_usd"),
            "implementation_cost_usd": total("implementation_cost_usd"),
            **{
                f"actions_{days}d": F.count_if(lead_days <= days)
                for days in (30, 60, 90)
            },
        },
    }
    return [
        _HeadlineMetric(name, *source, value)
        for source, metrics in by_source.items()
        for name, value in metrics.items()
    ]


def _assumptions(spark: SparkSession, savings: SavingsReview) -> DataFrame:
    forecasts = [
        with_labels(
            forecast_assumptions(spark, name, trends.MONTHLY_GROWTH),
            subject=f"{name} forecast",
        )
        for name in ("cost", "demand", "procurement")
    ]
    plan = {
        "subject": "capacity risk and action plan",
        "history": "each pool's highest hourly demand and mean billed cost per day",
        "method": f"one action per pool, with savings counted for {savings.horizon_days} days from the last of usage",
    }
    scenarios = [
        {"scenario": name, "demand_factor": float(factor)}
        for name, factor in savings.scenarios.items()
    ]
    return union_by_name(
        [*forecasts, literal_rows(spark, [plan | scenario for scenario in scenarios])]
    )


@scratch_scope()
def management_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    planning_dir: str | None = None,
) -> DataFrame:
    """Write the nine result tables, ``headline_figures`` and ``assumptions``, and return a one-row metrics summary.

    Raw tables are cleaned once for all analyses. Each headline metric is computed from its written result table.
    """
    output = OutputFolder(spark, output_dir)
    output.require_apart_from(input_dir)
    fleet = Fleet.open(spark, input_dir).cleaned_once({USAGE: USAGE_COLUMNS})
    planning = PlanningTables(spark, planning_dir or input_dir)
    savings = SavingsReview(fleet, planning)
    usage = fleet.usage
    ledger = fleet.ledger
    pools = savings.pools
    span = savings.span

    def write_results(analyses: Mapping) -> dict[str, DataFrame]:
        return dict(
            zip(
                analyses,
                run_concurrently(
                    spark, lambda name: output.parquet(name, analyses[name]()), analyses
                ),
            )
        )

    results = write_results(
        {
            "action_plan": lambda: savings.plan,
            "team_chargeback": lambda: compute_team_chargeback(
                fleet.billing, ledger, usage, pools
            ),
            "unattributable_costs": lambda: find_unattributable_lines(ledger, pools),
            "cost_forecast_scenarios": lambda: trends.forecast_cost_by_scenario(
                trends.build_team_cost_history(ledger)
            ),
            "demand_capacity_scenarios": lambda: forecast_demand_and_capacity(
                usage, pools, span
            ),
            "procurement_forecast": lambda: forecast_procurement(
                usage, pools, planning.latest_terms, span
            ),
        }
    )
    results |= write_results(
        {
            "savings_candidates": lambda: savings.candidates,
            "pool_capacity_risk": lambda: savings.sized,
            "cross_region_placement": lambda: savings.placement,
        }
    )
    chargeback = results["team_chargeback"].select("usage_month", "total_usd")
    reconcile(
        "the chargeback", chargeback, aggregate_monthly_cost(ledger), by=["usage_month"]
    )

    metrics = _headline_metrics()
    by_table = union_by_name(
        with_scalars(results[table], span).agg(
            *(
                metric.value.alias(metric.name)
                for metric in metrics
                if metric.table == table
            )
        )
        for table in dict.fromkeys(metric.table for metric in metrics)
    )
    summary = output.parquet(
        "summary",
        by_table.agg(*(F.max(metric.name).alias(metric.name) for metric in metrics)),
    )
    unpivoted = explode_rows(
        {
            "figure": name,
            "value": F.col(name).cast("double"),
            "source_table": table,
            "kind": kind,
        }
        for name, table, kind, _ in metrics
    )
    output.csv_reports(
        {
            "headline_figures": summary.select(unpivoted),
            "assumptions": _assumptions(spark, savings),
        }
    )
    return summary
