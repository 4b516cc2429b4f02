"""Event-adjusted forecasts that distinguish one-off events from level shifts.

An unadjusted trend mistakes a recent campaign for growth, and extrapolates a new customer as indefinite growth.
Here, each combination of team, product and region is a daily series. Days covered by a one-off event are excluded
from the fit. A level shift starts a new segment, the slope is estimated only within segments, and the forecast
starts from the latest segment's level. The slope and the latest shift are shrunk toward zero according to their
signal-to-noise ratios, so a clear shift affects the forecast from its first day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackledger.costs.periods import aggregate_daily_cost
from rackledger.events.scopes import SCOPE_COLUMNS, explode_scopes, get_scoped_events
from rackledger.forecast.trends import HORIZONS
from rackledger.functions.dates import days_in_month, month_label
from rackledger.functions.numeric import (
    clamp_non_negative,
    zero_if_null,
    positive_or_null,
    total,
)
from rackledger.operators.joins import with_scalars
from rackledger.operators.reshape import union_by_name
from rackledger.sources.workspace import materialize

ONE_OFF_EVENTS = ("Incident", "Campaign")
LEVEL_SHIFT_EVENTS = ("Customer", "Launch", "Pricing")
# Assumed duration of a one-off event with an unparseable end. Open-ended events are treated as level shifts.
UNKNOWN_DURATION_DAYS = 7
# Days per independent observation. Pool changes persist for weeks or months, so daily values are autocorrelated.
DAYS_PER_OBSERVATION = 90

_METRICS = ("cost_usd", "gpu_hours")
_FLAGS = ("one_off", "change")


def _build_daily_facts(
    ledger: DataFrame, usage: DataFrame, pools: DataFrame, span: DataFrame
) -> DataFrame:
    costs = aggregate_daily_cost(
        ledger.join(pools.select("pool_id", "product_id", "region"), "pool_id", "left"),
        SCOPE_COLUMNS,
    )
    gpu_hours = (
        usage.groupBy("pool_id", "team_id", "product_id", "day")
        .agg(F.sum(positive_or_null("active_gpu_count")).alias("gpu_hours"))
        .join(pools.select("pool_id", "region"), "pool_id", "left")
        .groupBy(*SCOPE_COLUMNS, "day")
        .agg(F.sum("gpu_hours").alias("gpu_hours"))
    )
    return with_scalars(union_by_name([costs, gpu_hours]), span).filter(
        F.col("day").between(F.col("first_day"), F.col("last_day"))
    )


def _build_daily_event_flags(events: DataFrame, span: DataFrame) -> DataFrame:
    """Flag the days in each scope on which a one-off event is active or a level shift begins."""
    event_type = F.col("event_type")
    start_date = F.to_date("start")
    is_one_off = event_type.isin(*ONE_OFF_EVENTS) & ~F.col("open_ended")
    end_date = F.coalesce(F.to_date("end"), start_date + (UNKNOWN_DURATION_DAYS - 1))
    clamped_start = F.greatest(start_date, "first_day")
    clamped_end = F.least(
        F.when(is_one_off, end_date).otherwise(start_date), "last_day"
    )
    return (
        with_scalars(get_scoped_events(events), span)
        .filter(
            event_type.isin(*ONE_OFF_EVENTS, *LEVEL_SHIFT_EVENTS)
            & (clamped_start <= clamped_end)
        )
        .withColumn("day", F.explode(F.sequence(clamped_start, clamped_end)))
        .groupBy("scope", "day")
        .agg(
            F.bool_or(is_one_off).alias("one_off"),
            F.bool_or(~is_one_off).alias("change"),
        )
    )


def _build_daily_history(facts: DataFrame, event_flags: DataFrame) -> DataFrame:
    """Build dense daily series, with ``x`` as the offset from the last day and ``level`` as the segment index."""
    series_keys = facts.select(*SCOPE_COLUMNS, "first_day", "last_day").distinct()
    series_flags = explode_scopes(series_keys).join(event_flags, "scope")
    sparse_history = (
        union_by_name([facts, series_flags])
        .groupBy(*SCOPE_COLUMNS, "first_day", "last_day", "day")
        .agg(
            *(total(metric).alias(metric) for metric in _METRICS),
            *((F.count_if(flag) > 0).alias(flag) for flag in _FLAGS),
        )
    )
    # Series are sparse. Fill gaps after partitioning by series so the generated rows are never shuffled.
    series_window = Window.partitionBy(*SCOPE_COLUMNS).orderBy("day")
    is_observed = F.col("each_day") == F.col("day")
    fill_start = F.when(
        F.lag("day").over(series_window).isNull(), F.col("first_day")
    ).otherwise(F.col("day"))
    fill_end = F.coalesce(F.lead("day").over(series_window) - 1, "last_day")
    return (
        sparse_history.withColumns({"since": fill_start, "until": fill_end})
        .withColumn("each_day", F.explode(F.sequence("since", "until")))
        .select(
            *(
                *SCOPE_COLUMNS,
                "last_day",
                F.datediff("each_day", "last_day").alias("x"),
            ),
            *(
                F.when(is_observed, F.col(metric)).otherwise(0.0).alias(metric)
                for metric in _METRICS
            ),
            *((is_observed & F.col(flag)).alias(flag) for flag in _FLAGS),
        )
        .withColumn(
            "level",
            F.count_if("change").over(Window.partitionBy(*SCOPE_COLUMNS).orderBy("x")),
        )
    )


def _shrunk_slope(x: Column, y: Column) -> Column:
    """Aggregate centred values into a least-squares slope, shrunk by the share attributable to noise."""
    slope = F.try_divide(F.sum(x * y), F.sum(x * x))
    explained_sum_squares = slope * F.sum(x * y)
    noise_sum_squares = DAYS_PER_OBSERVATION * F.try_divide(
        F.sum(y * y) - explained_sum_squares, F.count(x)
    )
    return slope * clamp_non_negative(
        1 - F.try_divide(noise_sum_squares, explained_sum_squares)
    )


def _build_trend_line(x: Column, y: Column, slope: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"), zero_if_null(slope).alias("slope"))


def _fit_trend_lines(history: DataFrame) -> DataFrame:
    """Fit adjusted and unadjusted trend lines per series and metric, each represented as a point and a slope."""
    x, is_included = F.col("x"), ~F.col("one_off")
    segment_window = Window.partitionBy(*SCOPE_COLUMNS, "level")
    segment_means = {
        f"level_{name}": F.avg(F.when(is_included, F.col(name))).over(segment_window)
        for name in ("x", *_METRICS)
    }
    is_latest_segment = F.col("level") == F.col("last_level")

    def subtract_segment_mean(name: str) -> Column:
        return F.when(is_included, F.col(name) - F.col(f"level_{name}"))

    def get_latest_mean(name: str, condition: Column = is_included) -> Column:
        return F.max_by(f"level_{name}", F.when(condition, x))

    def fit_adjusted(metric: str) -> Column:
        slope = zero_if_null(
            _shrunk_slope(subtract_segment_mean("x"), subtract_segment_mean(metric))
        )
        is_pre_shift = is_included & ~is_latest_segment
        extrapolated_level = get_latest_mean(metric, is_pre_shift) + slope * (
            get_latest_mean("x") - get_latest_mean("x", is_pre_shift)
        )
        shift = get_latest_mean(metric) - extrapolated_level
        level_variance = F.try_divide(
            F.avg(F.pow(subtract_segment_mean(metric), 2)),
            F.count_if(is_included & is_latest_segment),
        )
        shrinkage = zero_if_null(
            shift * F.try_divide(level_variance, level_variance + shift * shift)
        )
        return _build_trend_line(
            get_latest_mean("x"), get_latest_mean(metric) - shrinkage, slope
        )

    def fit_unadjusted(metric: str) -> Column:
        return _build_trend_line(F.avg(x), F.avg(metric), F.regr_slope(metric, x))

    return (
        history.withColumns(segment_means)
        .withColumn(
            "last_level",
            F.max(F.when(is_included, F.col("level"))).over(
                Window.partitionBy(*SCOPE_COLUMNS)
            ),
        )
        .groupBy(*SCOPE_COLUMNS, "last_day")
        .agg(
            *(fit_adjusted(metric).alias(f"adjusted_{metric}") for metric in _METRICS),
            *(fit_unadjusted(metric).alias(f"plain_{metric}") for metric in _METRICS),
            F.count_if("one_off").alias("excluded_days"),
            F.max("level").alias("lasting_changes"),
        )
    )


def forecast_with_event_adjustment(
    ledger: DataFrame,
    usage: DataFrame,
    pools: DataFrame,
    events: DataFrame,
    span: DataFrame,
) -> DataFrame:
    """Forecast each team's monthly cost and GPU hours after ``span``, with and without event adjustment.

    ``excluded_days`` and ``lasting_changes`` are summed over the team's series. A series falls back to its
    unadjusted trend if all of its days are excluded.
    """
    facts = materialize(_build_daily_facts(ledger, usage, pools, span))
    trend_lines = _fit_trend_lines(
        _build_daily_history(facts, _build_daily_event_flags(events, span))
    )
    month = F.col("month")

    def project_monthly_total(line_col: str) -> Column:
        month_midpoint = F.datediff(month, "last_day") + (days_in_month(month) - 1) / 2
        daily_rate = F.col(f"{line_col}.y") + F.col(f"{line_col}.slope") * (
            month_midpoint - F.col(f"{line_col}.x")
        )
        return clamp_non_negative(daily_rate) * days_in_month(month)

    unadjusted = {
        metric: project_monthly_total(f"plain_{metric}") for metric in _METRICS
    }
    adjusted = {
        metric: F.coalesce(
            project_monthly_total(f"adjusted_{metric}"), unadjusted[metric]
        )
        for metric in _METRICS
    }
    return (
        trend_lines.withColumn("horizon", F.explode(F.lit(list(HORIZONS))))
        .withColumn(
            "month", F.add_months(F.trunc("last_day", "month"), F.col("horizon"))
        )
        .groupBy("team_id", "horizon", month_label(month).alias("forecast_month"))
        .agg(
            *(
                F.sum(adjusted[metric]).alias(f"forecast_{metric}")
                for metric in _METRICS
            ),
            *(
                F.sum(unadjusted[metric]).alias(f"unadjusted_{metric}")
                for metric in _METRICS
            ),
            F.sum("excluded_days").alias("excluded_days"),
            F.sum("lasting_changes").alias("lasting_changes"),
        )
    )
