"""Volume, GPU hour and peak GPU forecasts by growth scenario, with backtest errors for each trend."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.forecast import trends
from rackledger.functions.dates import days_in_month, month_start
from rackledger.functions.numeric import clamp_non_negative, zero_if_negligible
from rackledger.operators.reshape import explode_rows, with_labels, union_by_name
from rackledger.operators.series import array_sum, fit_line, extrapolate_line

_SERIES_KEYS = ["measure", "group_1", "group_2"]
_PEAK_MEASURE = "peak_gpus"


def _build_series(usage: DataFrame, pools: DataFrame, span: DataFrame) -> DataFrame:
    daily_rates = explode_rows(
        {"measure": name, "values": F.col(name)} for name in trends.DEMAND_MEASURES
    )
    demand = trends.build_demand_history(usage, span).select(
        *trends.PRODUCT_UNIT, "last_period", daily_rates
    )
    peaks = trends.build_peak_history(usage, pools, span).select(
        *trends.TEAM_REGION, "last_period", F.lit(_PEAK_MEASURE), "peak"
    )
    return union_by_name(
        df.toDF("group_1", "group_2", "last_period", "measure", "values")
        for df in (demand, peaks)
    )


def _monthly_scale_factor(period: Column) -> Column:
    """Return the factor that converts a series value to a monthly one: days in the month for rates, 1 for peaks."""
    return F.when(F.col("measure") == _PEAK_MEASURE, 1).otherwise(
        days_in_month(month_start(period))
    )


def _with_backtest(horizons_df: DataFrame) -> DataFrame:
    """Add the MAE of the trend and naive forecasts from a rolling-origin backtest with no look-ahead."""
    values = F.col("values")
    horizon = F.col("horizon")
    num_months = F.size("values")
    origins = F.filter(
        F.sequence(F.lit(1), num_months),
        lambda origin: (origin >= trends.FIRST_BACKTEST_ORIGIN)
        & (origin + horizon <= num_months),
    )

    def compute_absolute_error(origin: Column, forecast: Column) -> Column:
        target_index = origin + horizon
        return F.abs(
            forecast - F.element_at(values, target_index)
        ) * _monthly_scale_factor(F.col("last_period") - num_months + target_index)

    trend_lines = F.transform(
        "origins", lambda origin: fit_line(F.slice(values, 1, origin))
    )
    forecasts = {
        "trend_mae": F.transform(
            trend_lines, lambda line: extrapolate_line(line, horizon)
        ),
        "naive_mae": F.transform(
            "origins", lambda origin: F.element_at(values, origin)
        ),
    }
    mae_columns = {
        name: zero_if_negligible(
            F.try_divide(
                array_sum(F.zip_with("origins", forecast, compute_absolute_error)),
                F.size("origins"),
            )
        )
        for name, forecast in forecasts.items()
    }
    return horizons_df.withColumn("origins", origins).withColumns(
        mae_columns | {"origins": F.size("origins").cast("long")}
    )


def forecast_demand_and_capacity(
    usage: DataFrame,
    pools: DataFrame,
    span: DataFrame,
    growth: Mapping[str, float] = trends.MONTHLY_GROWTH,
) -> DataFrame:
    """Return one forecast per series, scenario and horizon: demand by product and unit, peaks by team and region."""
    backtest_results = _with_backtest(
        trends.explode_horizons(_build_series(usage, pools, span), trends.HORIZONS)
    )
    capacity = trends.compute_installed_gpus(pools, span, trends.HORIZONS).drop(
        "forecast_month"
    )
    capacity = with_labels(
        capacity.withColumnsRenamed(dict(zip(trends.TEAM_REGION, _SERIES_KEYS[1:]))),
        measure=_PEAK_MEASURE,
    )
    forecast = F.col("forecast")
    return (
        trends.with_scenarios(
            backtest_results,
            "values",
            growth,
            _monthly_scale_factor(F.col("last_period") + F.col("horizon")),
        )
        .join(capacity, [*_SERIES_KEYS, "horizon"], "left")
        .select(
            *(
                *_SERIES_KEYS,
                "scenario",
                "horizon",
                "forecast_month",
                forecast,
                "lower_bound",
                "upper_bound",
            ),
            clamp_non_negative(forecast - F.col("installed_gpus")).alias(
                "shortfall_gpus"
            ),
            clamp_non_negative(F.col("committed_gpus") - forecast).alias(
                "idle_committed_gpus"
            ),
            *("origins", "trend_mae", "naive_mae"),
        )
    )
