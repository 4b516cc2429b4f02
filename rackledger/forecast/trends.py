"""Linear trend forecasts of monthly cost, demand and peak load, and a backtest of the method."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import is_in_service
from rackledger.costs.periods import aggregate_monthly_cost
from rackledger.functions.dates import (
    day_of_hour,
    days_in_month,
    month_label,
    month_number,
    month_start,
)
from rackledger.functions.numeric import (
    clamp_non_negative,
    positive_or_null,
    safe_divide,
    total,
)
from rackledger.operators.joins import with_scalars
from rackledger.operators.reshape import explode_rows, explode_scenarios, union_by_name
from rackledger.operators.series import (
    array_sum,
    densify_series,
    fit_line,
    period_range,
    prediction_standard_error,
    extrapolate_line,
)
from rackledger.schema import COMMITTED_MODELS
from rackledger.sources.workspace import materialize
from rackledger.usage.capacity import concurrent_demand

HORIZONS = (1, 2, 3, 4, 5, 6)
# Growth factor per scenario, compounded monthly on top of the trend.
MONTHLY_GROWTH = {"low": 0.97, "base": 1.0, "high": 1.03}
# Z-score for a 95% prediction interval, assuming normally distributed residuals.
INTERVAL_Z_SCORE = 1.96

BACKTEST_HORIZONS = (1, 3, 6)
# Minimum months of training history for a backtest forecast.
FIRST_BACKTEST_ORIGIN = 3
_MOVING_AVERAGE_MONTHS = 3

PRODUCT_UNIT = ["product_id", "volume_unit"]
TEAM_REGION = ["team_id", "region"]
DEMAND_MEASURES = {"volume": "business_volume", "gpu_hours": "active_gpu_count"}


def explode_horizons(df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Explode to one row per ``horizon`` after ``last_period``, adding ``forecast_month`` and its ``first_day``."""
    return (
        df.withColumn("horizon", F.explode(F.lit(list(horizons))))
        .withColumn("first_day", month_start(F.col("last_period") + F.col("horizon")))
        .withColumn("forecast_month", month_label("first_day"))
    )


def _get_usage_month_range(span: DataFrame) -> DataFrame:
    return span.select(
        month_number("first_day").alias("first_period"),
        month_number("last_day").alias("last_period"),
    )


def _project_to_horizon(line_col: str) -> Column:
    return extrapolate_line(F.col(line_col), F.col("horizon"))


def build_team_cost_history(ledger: DataFrame) -> DataFrame:
    """Build each team's ``cost_usd`` series by usage month, covering the ledger's full range of months."""
    monthly_costs = materialize(
        aggregate_monthly_cost(ledger, "team_id").withColumn(
            "period", month_number("usage_month")
        )
    )
    return densify_series(
        monthly_costs.dropna(), ["team_id"], ["cost_usd"], period_range(monthly_costs)
    )


def with_scenarios(
    horizons_df: DataFrame,
    values_col: str,
    growth: Mapping[str, float],
    multiplier: Column | int = 1,
) -> DataFrame:
    """Add a trend ``forecast`` and its prediction interval for each ``scenario``, scaled by ``multiplier``."""
    horizon = F.col("horizon")
    forecast = F.col("forecast")
    margin = F.col("margin")
    scale = F.pow("factor", horizon) * multiplier
    return (
        horizons_df.withColumn("line", fit_line(F.col(values_col)))
        .withColumn(
            "error",
            prediction_standard_error(F.col(values_col), F.col("line"), horizon),
        )
        .select("*", explode_scenarios(growth))
        .withColumns(
            {
                "forecast": _project_to_horizon("line") * scale,
                "margin": INTERVAL_Z_SCORE * F.col("error") * scale,
            }
        )
        .withColumns(
            {
                "lower_bound": clamp_non_negative(forecast - margin),
                "upper_bound": forecast + margin,
            }
        )
    )


def forecast_cost_by_scenario(
    history: DataFrame, growth: Mapping[str, float] = MONTHLY_GROWTH
) -> DataFrame:
    """Forecast each team's cost from its linear trend under each scenario, with prediction intervals."""
    column_mapping = {
        "forecast": "forecast_usd",
        "lower_bound": "lower_usd",
        "upper_bound": "upper_usd",
    }
    forecasts = with_scenarios(explode_horizons(history, HORIZONS), "cost_usd", growth)
    return forecasts.select(
        "team_id", "scenario", "horizon", "forecast_month", *column_mapping
    ).withColumnsRenamed(column_mapping)


def _explode_method_forecasts(training_values: Column) -> Column:
    """Return one row per ``method``, with its ``forecast`` at ``horizon`` from ``training_values`` and ``line``."""
    recent_values = F.slice(F.reverse(training_values), 1, _MOVING_AVERAGE_MONTHS)
    forecasts = {
        "naive": recent_values[0],
        "mean3": array_sum(recent_values) / F.size(recent_values),
        "trend": _project_to_horizon("line"),
    }
    return explode_rows(
        {"method": name, "forecast": forecast} for name, forecast in forecasts.items()
    )


def compute_baseline_forecasts(
    history: DataFrame, horizons: Sequence[int] = (3, 6)
) -> DataFrame:
    """Forecast each team's cost with every method evaluated by ``backtest``."""
    costs = F.col("cost_usd")
    return (
        explode_horizons(history.withColumn("line", fit_line(costs)), horizons)
        .select(
            "team_id", "horizon", "forecast_month", _explode_method_forecasts(costs)
        )
        .withColumnRenamed("forecast", "forecast_usd")
    )


def backtest(history: DataFrame) -> DataFrame:
    """Compute error metrics for the trend and two baselines using a rolling-origin backtest with no look-ahead."""
    origin = F.col("origin")
    horizon = F.col("horizon")
    training_values = F.col("known")
    absolute_error = F.abs(F.col("forecast") - F.col("actual"))
    return (
        history.withColumn(
            "origin", F.explode(F.sequence(F.lit(1), F.size("cost_usd")))
        )
        .filter(origin >= FIRST_BACKTEST_ORIGIN)
        .withColumn("known", F.slice("cost_usd", 1, origin))
        .withColumn("line", fit_line(training_values))
        .withColumn("horizon", F.explode(F.lit(list(BACKTEST_HORIZONS))))
        .filter(origin + horizon <= F.size("cost_usd"))
        .withColumn("actual", F.element_at("cost_usd", origin + horizon))
        .select(
            "team_id", "horizon", "actual", _explode_method_forecasts(training_values)
        )
        .groupBy("team_id", "method", "horizon")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(absolute_error).alias("mae_usd"),
            F.sqrt(F.avg(absolute_error * absolute_error)).alias("rmse_usd"),
            safe_divide(F.sum(absolute_error), F.sum(F.abs("actual"))).alias("wape"),
        )
    )


def build_demand_history(usage: DataFrame, span: DataFrame) -> DataFrame:
    """Build monthly ``DEMAND_MEASURES`` series per product and unit, as daily rates to normalize for month length."""
    num_days = days_in_month(month_start(F.col("period")))
    daily_rates = [
        (total(positive_or_null(source_col).cast("double")) / num_days).alias(name)
        for name, source_col in DEMAND_MEASURES.items()
    ]
    valid_usage = usage.dropna(subset=[*PRODUCT_UNIT, "timestamp_utc"]).withColumn(
        "period", month_number("day")
    )
    monthly_demand = valid_usage.groupBy(*PRODUCT_UNIT, "period").agg(*daily_rates)
    return densify_series(
        monthly_demand,
        PRODUCT_UNIT,
        list(DEMAND_MEASURES),
        _get_usage_month_range(span),
    )


def forecast_product_demand(usage: DataFrame, span: DataFrame) -> DataFrame:
    """Forecast monthly volume and GPU hours per product and unit from the trends in their daily rates."""
    trend_lines = build_demand_history(usage, span).withColumns(
        {name: fit_line(F.col(name)) for name in DEMAND_MEASURES}
    )
    forecasts = [
        (_project_to_horizon(name) * days_in_month("first_day")).alias(
            f"forecast_{name}"
        )
        for name in DEMAND_MEASURES
    ]
    return explode_horizons(trend_lines, HORIZONS).select(
        *PRODUCT_UNIT, "horizon", "forecast_month", *forecasts
    )


def build_peak_history(
    usage: DataFrame, pools: DataFrame, span: DataFrame
) -> DataFrame:
    """Build a monthly series of ``peak`` concurrent demand for every team and region in the inventory."""
    assigned_pools = pools.dropna(subset=TEAM_REGION)
    peaks = (
        concurrent_demand(usage, assigned_pools, TEAM_REGION)
        .groupBy(*TEAM_REGION, month_number(day_of_hour(F.col("hour"))).alias("period"))
        .agg(F.max("demand").alias("peak"))
    )
    return densify_series(
        union_by_name([peaks, assigned_pools.select(TEAM_REGION)]),
        TEAM_REGION,
        ["peak"],
        _get_usage_month_range(span),
    )


def compute_installed_gpus(
    pools: DataFrame, span: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Count installed and committed GPUs per team and region at the start of each forecast month."""
    is_active = is_in_service(F.col("first_day"))
    is_committed = F.col("procurement_model").isin(*COMMITTED_MODELS)
    return (
        explode_horizons(
            with_scalars(
                pools.dropna(subset=TEAM_REGION), _get_usage_month_range(span)
            ),
            horizons,
        )
        .groupBy(*TEAM_REGION, "horizon", "forecast_month")
        .agg(
            total(positive_or_null("gpu_count"), is_active).alias("installed_gpus"),
            total(positive_or_null("gpu_count"), is_active & is_committed).alias(
                "committed_gpus"
            ),
        )
    )


def compute_capacity_gaps(
    usage: DataFrame,
    pools: DataFrame,
    span: DataFrame,
    horizons: Sequence[int] = (3, 6),
) -> DataFrame:
    """Compare forecast peak demand per team and region with the capacity from ``compute_installed_gpus``."""
    trend_lines = build_peak_history(usage, pools, span).select(
        *TEAM_REGION, fit_line(F.col("peak")).alias("line")
    )
    forecast = F.col("forecast_peak_gpus")
    return (
        compute_installed_gpus(pools, span, horizons)
        .join(trend_lines, TEAM_REGION)
        .withColumn("forecast_peak_gpus", _project_to_horizon("line"))
        .select(
            *TEAM_REGION,
            "horizon",
            "forecast_month",
            forecast,
            "installed_gpus",
            "committed_gpus",
        )
        .withColumn(
            "shortfall_gpus", clamp_non_negative(forecast - F.col("installed_gpus"))
        )
        .withColumn(
            "idle_committed_gpus",
            clamp_non_negative(F.col("committed_gpus") - forecast),
        )
    )
