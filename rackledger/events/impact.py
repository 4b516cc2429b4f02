"""Load, service metrics and cost around each business event. A fact counts in full toward each overlapping event."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.billing import has_valid_period
from rackledger.costs.periods import (
    PERIOD_COLUMNS,
    overlap_days,
    period_days,
    filter_priced_lines,
)
from rackledger.events.scopes import SCOPE_COLUMNS, explode_scopes, get_scoped_events
from rackledger.functions.dates import ONE_MICROSECOND
from rackledger.functions.numeric import zero_if_null, total
from rackledger.operators.joins import prepare_skew_join_lookup, join_null_safe
from rackledger.operators.reshape import explode_rows, union_by_name
from rackledger.sources.workspace import materialize

METRICS = (
    "active_gpu_count",
    "gpu_utilization_pct",
    "p95_latency_ms",
    "queue_time_seconds",
    "availability_pct",
)


def _build_event_phases(events: DataFrame, margin: timedelta) -> DataFrame:
    """Build each event's phases as inclusive time ranges. Open-ended events have a null ``last`` and no 'after'."""
    start, end = F.col("start"), F.col("end")
    ranges = {
        "before": (start - margin, start - ONE_MICROSECOND),
        "during": (start, end),
        "after": (end + ONE_MICROSECOND, end + margin),
    }
    phases = explode_rows(
        {"phase": phase, "first": first, "last": last}
        for phase, (first, last) in ranges.items()
    )
    return (
        get_scoped_events(events)
        .select("event_id", "scope", phases)
        .filter(F.col("first").isNotNull())
        .withColumns({"first_day": F.to_date("first"), "last_day": F.to_date("last")})
    )


def _add_day_segments(
    usage: DataFrame, regions: DataFrame, phases: DataFrame
) -> DataFrame:
    """Add a segment number (``stretch``), splitting each day at the hours where an in-scope phase starts or ends.

    These boundary hours are stored as a bitmask. Only rows within a boundary hour need their exact timestamp
    (``own_instant``) to determine their phase.
    """
    boundary = F.explode(F.array("first", "last")).alias("boundary")
    boundaries = phases.select("scope", boundary).withColumn(
        "day", F.to_date("boundary")
    )
    hour_mask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("boundary")))
    scope_masks = boundaries.groupBy("scope", "day").agg(hour_mask.alias("hours"))

    pool_days = usage.select("pool_id", "team_id", "product_id", "day").distinct()
    dimension_days = (
        pool_days.join(regions, "pool_id", "left")
        .select(*SCOPE_COLUMNS, "day")
        .distinct()
    )
    matched_masks = explode_scopes(dimension_days).join(
        prepare_skew_join_lookup(scope_masks, "day"), ["scope", "day"]
    )
    masks = materialize(
        matched_masks.groupBy(*SCOPE_COLUMNS, "day").agg(
            F.bit_or("hours").alias("hours")
        )
    )

    shifted_mask = F.call_function(
        "shiftright", zero_if_null("hours"), F.hour("timestamp_utc")
    )
    usage_with_masks = join_null_safe(
        usage.join(regions, "pool_id", "left"), masks, [*SCOPE_COLUMNS, "day"], "left"
    )
    return usage_with_masks.withColumns(
        {
            "stretch": F.bit_count(shifted_mask),
            "own_instant": F.when(shifted_mask % 2 == 1, F.col("timestamp_utc")),
        }
    )


def compute_event_phase_metrics(
    usage: DataFrame, pools: DataFrame, events: DataFrame, margin_days: int = 7
) -> DataFrame:
    """Compute mean metrics in each event's scope before, during and after the event.

    Days in the interior of a phase use daily totals per scope. Only its first and last day use segment totals,
    also pre-aggregated per scope, so events are never joined to individual usage rows.
    """
    phases = _build_event_phases(events, timedelta(days=margin_days))
    partial_aggs = {
        "usage_rows": F.count("*"),
        **{f"sum_{metric}": F.sum(metric) for metric in METRICS},
        **{f"count_{metric}": F.count(metric) for metric in METRICS},
    }
    partial_exprs = [aggregate.alias(name) for name, aggregate in partial_aggs.items()]
    merge_exprs = [F.sum(name).alias(name) for name in partial_aggs]

    day = F.col("day")
    timestamp = F.col("timestamp_utc")
    segments = materialize(
        _add_day_segments(
            usage.filter(timestamp.isNotNull()),
            materialize(pools.select("pool_id", "region")),
            phases,
        )
        .groupBy(*SCOPE_COLUMNS, day, "stretch", "own_instant")
        .agg(F.min(timestamp).alias("timestamp_utc"), *partial_exprs)
    )
    daily_totals = explode_scopes(
        segments.groupBy(*SCOPE_COLUMNS, "day").agg(*merge_exprs)
    )
    interior_days = (
        daily_totals.groupBy("scope", "day")
        .agg(*merge_exprs)
        .join(phases, "scope")
        .filter(
            (day > F.col("first_day"))
            & (F.col("last").isNull() | (day < F.col("last_day")))
        )
    )

    boundary_days = phases.withColumn(
        "day", F.explode(F.array_distinct(F.array("first_day", "last_day")))
    )
    boundary_keys = daily_totals.select(*SCOPE_COLUMNS, "day", "scope").join(
        boundary_days, ["scope", "day"], "left_semi"
    )
    boundary_segments = (
        join_null_safe(segments, boundary_keys, [*SCOPE_COLUMNS, "day"])
        .groupBy("scope", "day", timestamp)
        .agg(*merge_exprs)
        .join(boundary_days, ["scope", "day"])
        .filter(timestamp.between(F.col("first"), F.coalesce("last", timestamp)))
    )

    mean_exprs = [
        F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in METRICS
    ]
    partial_totals = union_by_name([phases, interior_days, boundary_segments])
    return partial_totals.groupBy("event_id", "phase").agg(
        total("usage_rows").alias("usage_rows"), *mean_exprs
    )


def compute_cost_during_events(
    ledger: DataFrame, pools: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the in-scope ledger lines that overlap each event, and sum their cost prorated to the overlapping days."""
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "net_cost_usd")]
    period_totals = (
        filter_priced_lines(ledger)
        .filter(has_valid_period())
        .join(pools.select("pool_id", "product_id", "region"), "pool_id", "left")
        .withColumn("lines", F.lit(1))
        .groupBy(*SCOPE_COLUMNS, *PERIOD_COLUMNS)
        .agg(*sum_exprs)
    )
    scope_totals = (
        explode_scopes(period_totals)
        .groupBy(F.col("scope").alias("billed_scope"), *PERIOD_COLUMNS)
        .agg(*sum_exprs)
    )

    first_day = F.to_date("start")
    last_day = F.to_date("end")
    period_start, period_end = map(F.col, PERIOD_COLUMNS)
    join_conditions = [
        F.col("scope") == F.col("billed_scope"),
        period_end >= first_day,
        last_day.isNull() | (period_start <= last_day),
    ]
    prorated_cost = (
        F.col("net_cost_usd") * overlap_days(first_day, last_day) / period_days()
    )
    return (
        get_scoped_events(events)
        .join(scope_totals, join_conditions, "left")
        .groupBy("event_id")
        .agg(
            total("lines").alias("billing_rows"), total(prorated_cost).alias("cost_usd")
        )
    )
