"""Entry points for forecasts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rackledger.fleet import Fleet
from rackledger.forecast import adjusted, smoothing, trends
from rackledger.forecast.assumptions import forecast_assumptions
from rackledger.forecast.scenarios import forecast_demand_and_capacity
from rackledger.planning import PlanningTables
from rackledger.savings.procurement import forecast_procurement
from rackledger.sources.outputs import OutputFolder


def _write_forecast_reports(
    forecast_type: str,
    forecast: DataFrame,
    growth: Mapping[str, float],
    output_dir: str | None,
) -> DataFrame:
    spark = forecast.sparkSession
    report_name = f"{forecast_type}_forecast"
    reports = {
        report_name: forecast,
        f"{report_name}_assumptions": forecast_assumptions(
            spark, forecast_type, growth
        ),
    }
    return OutputFolder.at(spark, output_dir, "forecast").csv_reports(reports)[
        report_name
    ]


def cost_forecast_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    growth: Mapping[str, float] = trends.MONTHLY_GROWTH,
) -> DataFrame:
    """Write a six-month cost forecast per team and growth scenario, along with its assumptions."""
    history = trends.build_team_cost_history(Fleet.open(spark, data_dir).ledger)
    return _write_forecast_reports(
        "cost", trends.forecast_cost_by_scenario(history, growth), growth, output_dir
    )


def demand_capacity_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    growth: Mapping[str, float] = trends.MONTHLY_GROWTH,
) -> DataFrame:
    """Write volume, GPU hour and peak GPU forecasts per scenario, with intervals, capacity gaps and backtest errors."""
    fleet = Fleet.open(spark, data_dir)
    forecast = forecast_demand_and_capacity(
        fleet.usage, fleet.pools, fleet.usage_span, growth
    )
    return _write_forecast_reports("demand", forecast, growth, output_dir)


def procurement_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    growth: Mapping[str, float] = trends.MONTHLY_GROWTH,
    planning_dir: str | None = None,
) -> DataFrame:
    """Write six-month cost and idle commitment forecasts for renewing, dropping or resizing expiring commitments."""
    fleet = Fleet.open(spark, data_dir)
    terms = PlanningTables(spark, planning_dir or data_dir).latest_terms
    forecast = forecast_procurement(
        fleet.usage_with_repeats, fleet.pools, terms, fleet.usage_span, growth
    )
    return _write_forecast_reports("procurement", forecast, growth, output_dir)


def forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast team cost three and six months ahead using naive, three-month moving average and trend methods."""
    return trends.compute_baseline_forecasts(
        trends.build_team_cost_history(Fleet.open(spark, data_dir).ledger)
    )


def cost_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cost trend against the naive and three-month moving average baselines."""
    return trends.backtest(
        trends.build_team_cost_history(Fleet.open(spark, data_dir).ledger)
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volume and GPU hours for the next six months, by product and volume unit."""
    fleet = Fleet.open(spark, data_dir)
    return trends.forecast_product_demand(fleet.usage, fleet.usage_span)


def capacity_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast GPU shortfalls and idle committed GPUs by team and region, three and six months ahead."""
    fleet = Fleet.open(spark, data_dir)
    return trends.compute_capacity_gaps(
        fleet.usage_with_repeats, fleet.pools, fleet.usage_span
    )


def seasonal_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's daily GPU hours for the next four weeks, accounting for weekly seasonality."""
    fleet = Fleet.open(spark, data_dir)
    return smoothing.forecast_team_daily_demand(fleet.usage, fleet.usage_span)


def event_adjusted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's cost and GPU hours for six months, excluding one-off events and retaining level shifts."""
    fleet = Fleet.open(spark, data_dir)
    return adjusted.forecast_with_event_adjustment(
        fleet.ledger, fleet.usage, fleet.pools, fleet.events, fleet.usage_span
    )
