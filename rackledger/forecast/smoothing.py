"""Daily demand forecasts using exponential smoothing with additive weekly seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.numeric import positive_or_null, total
from rackledger.operators.series import array_sum, densify_series

WEEK = 7
# Candidate smoothing factors for the level, and the fixed seasonal smoothing factor.
ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
GAMMA = 0.1
# An inactive team's level decays toward zero without reaching it, so forecasts below this are set to zero.
_ZERO_DEMAND_THRESHOLD = 0.001


def _fit_exponential_smoothing(values: Column, alpha: Column) -> Column:
    """Fit a series and return the ``rmse`` and the final ``level`` and ``season`` components.

    The seasonal array is rotated at each step so that its first element always applies to the next day.
    """
    first_week = F.slice(values, 1, WEEK)
    remaining_values = F.slice(values, WEEK + 1, F.size(values))
    initial_level = array_sum(first_week) / WEEK

    def build_state(
        level: Column, season: Column, sum_squared_errors: Column
    ) -> Column:
        return F.struct(
            level.alias("level"),
            season.alias("season"),
            sum_squared_errors.alias("squares"),
        )

    def update_state(state: Column, value: Column) -> Column:
        level, season = state["level"], state["season"]
        error = value - level - season[0]
        rotated_season = F.array_append(
            F.slice(season, 2, WEEK - 1), season[0] + GAMMA * error
        )
        return build_state(
            level + alpha * error, rotated_season, state["squares"] + error * error
        )

    def finalize_fit(final_state: Column) -> Column:
        rmse = F.sqrt(final_state["squares"] / F.size(remaining_values))
        return F.struct(
            F.round(rmse, 6).alias("score"),
            alpha.alias("alpha"),
            rmse.alias("rmse"),
            final_state.alias("final"),
        )

    initial_state = build_state(
        initial_level,
        F.transform(first_week, lambda value: value - initial_level),
        F.lit(0.0),
    )
    return F.aggregate(remaining_values, initial_state, update_state, finalize_fit)


def forecast_team_daily_demand(
    usage: DataFrame, span: DataFrame, days_ahead: int = 28
) -> DataFrame:
    """Forecast each team's daily GPU hours using the alpha with the lowest RMSE. Requires two weeks of history."""
    daily_usage = (
        usage.dropna(subset=["team_id", "timestamp_utc"])
        .groupBy("team_id", F.unix_date("day").alias("period"))
        .agg(total(positive_or_null("active_gpu_count")).alias("hours"))
    )
    history = densify_series(
        daily_usage,
        ["team_id"],
        ["hours"],
        span.select(F.unix_date("last_day").alias("last_period")),
    )
    best_fit = F.array_min(
        F.transform(
            F.lit(list(ALPHAS)),
            lambda alpha: _fit_exponential_smoothing(F.col("hours"), alpha),
        )
    )

    horizon = F.col("ahead")
    forecast = (
        F.col("fit.final.level") + F.col("fit.final.season")[(horizon - 1) % WEEK]
    )
    return (
        history.filter(F.size("hours") >= 2 * WEEK)
        .withColumn("fit", best_fit)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))))
        .select(
            "team_id",
            F.date_from_unix_date(F.col("last_period") + horizon).alias("day"),
            "fit.alpha",
            "fit.rmse",
            F.when(forecast < _ZERO_DEMAND_THRESHOLD, 0.0)
            .otherwise(forecast)
            .alias("forecast_gpu_hours"),
        )
    )
