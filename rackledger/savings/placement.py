"""Optimize the placement of active pools across regions to minimize GPU cost.

Pools with the same GPU model, current region and eligible target regions form a demand class. The number of classes
depends on the regions and models, not on fleet size. Min-cost flow is solved at the class level, and the resulting
flows are then allocated to each class's pools using cumulative GPU counts.
"""

from collections import Counter
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.inventory import get_active_pools
from rackledger.events.scopes import get_scoped_events, with_open_events
from rackledger.functions.dates import HOURS_PER_DAY, hour_start
from rackledger.functions.numeric import zero_if_null, positive_or_null
from rackledger.operators.joins import with_scalars
from rackledger.operators.reshape import literal_rows, union_by_name
from rackledger.operators.running import with_running_counts
from rackledger.planning import PlanningTables
from rackledger.savings.surplus import BLOCKING_EVENT_TYPES
from rackledger.savings.transport import Demand, Offer, solve_min_cost_flow
from rackledger.schema import CRITICAL_TIER, STANDBY_ROLES
from rackledger.service.rules import build_rule_timeline
from rackledger.sources.workspace import materialize
from rackledger.usage.capacity import HARDWARE_KEYS, HOURS_PER_YEAR

HOURS_PER_MONTH = HOURS_PER_YEAR / 12
STALE_AFTER_DAYS = 7

_SERVICE_KEYS = ["team_id", "product_id"]
_DEMAND_CLASS_KEYS = ["gpu_model", "region", "targets"]


def _summarize_services(rules: DataFrame, span: DataFrame) -> DataFrame:
    """Return each service's critical flag and region count, based on the SLA rules in effect on the last day."""
    as_of_day = F.unix_date("last_day")
    return (
        with_scalars(build_rule_timeline(rules), span)
        .filter((F.col("since") <= as_of_day) & (as_of_day < F.col("until")))
        .groupBy(*_SERVICE_KEYS)
        .agg(
            F.bool_or(F.col("rule.priority_tier") == CRITICAL_TIER).alias("critical"),
            F.count_distinct("region").alias("ruled_regions"),
        )
    )


def _build_workloads(
    telemetry: DataFrame,
    pools: DataFrame,
    rules: DataFrame,
    events: DataFrame,
    span: DataFrame,
    stale_after_days: int,
) -> DataFrame:
    """Return active pools with their ``gpus``, regional list ``price`` and any ``reason`` that blocks relocation."""
    prices = pools.groupBy(HARDWARE_KEYS).agg(
        F.round(F.avg(positive_or_null("hourly_list_price_usd")), 6).alias("price")
    )
    last_reported = telemetry.groupBy("pool_id").agg(F.max("hour").alias("last_heard"))
    active_pools = get_active_pools(pools, span).withColumn(
        "now", hour_start(F.col("last_hour"))
    )
    blocking_events = get_scoped_events(events).filter(
        F.col("event_type").isin(*BLOCKING_EVENT_TYPES)
    )

    hours_since_report = F.col("last_hour") - F.col("last_heard")
    reason = (
        F.when(
            F.col("critical") | F.col("failover_role").isin(*STANDBY_ROLES),
            "redundancy",
        )
        .when(~F.col("procurement_model").eqNullSafe("OnDemand"), "committed")
        .when(
            hours_since_report.isNull()
            | (hours_since_report >= stale_after_days * HOURS_PER_DAY),
            "silent",
        )
        .when(F.col("open_events") > 0, "event")
    )
    return (
        with_open_events(
            materialize(active_pools.join(last_reported, "pool_id", "left")),
            "now",
            blocking_events,
            ["pool_id"],
        )
        .join(_summarize_services(rules, span), _SERVICE_KEYS, "left")
        .join(prices, HARDWARE_KEYS, "left")
        .select(
            "pool_id",
            *_SERVICE_KEYS,
            *HARDWARE_KEYS,
            F.col("gpu_count").alias("gpus"),
            "price",
            reason.alias("reason"),
        )
    )


def _with_target_regions(
    workloads: DataFrame, allowed_regions: DataFrame, offers: DataFrame
) -> DataFrame:
    """Add ``targets``: the other regions that meet a pool's data residency rules and offer its GPU model."""
    approved_regions = allowed_regions.groupBy(_SERVICE_KEYS).agg(
        F.collect_set("region").alias("approved")
    )
    offered_regions = offers.groupBy("gpu_model").agg(
        F.collect_set("region").alias("offered")
    )
    other_regions = F.array_except("approved", F.array("region"))
    residency_reason = F.when(
        zero_if_null(F.array_size(other_regions)) == 0, "residency"
    )
    return (
        workloads.join(approved_regions, _SERVICE_KEYS, "left")
        .join(offered_regions, "gpu_model", "left")
        .withColumn("reason", F.coalesce("reason", residency_reason))
        .select(
            *workloads.columns,
            F.sort_array(F.array_intersect(other_regions, "offered")).alias("targets"),
        )
    )


def _filter_available_offers(
    supply: DataFrame, events: DataFrame, span: DataFrame
) -> DataFrame:
    as_of_time = hour_start(F.col("last_hour"))
    shortages = (
        with_scalars(get_scoped_events(events), span)
        .filter(F.col("event_type") == "Capacity")
        .filter(F.col("scope.team_id").isNull() & F.col("scope.product_id").isNull())
        .filter(as_of_time.between(F.col("start"), F.coalesce("end", as_of_time)))
        .select("scope.region")
    )
    return supply.join(shortages, "region", "left_anti")


def find_cheapest_moves(movable_pools: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute how many ``gpus`` each pool should move to each ``target_region`` in ``targets`` to minimize cost."""
    demand_classes = (
        movable_pools.groupBy(*_DEMAND_CLASS_KEYS, "price")
        .agg(F.sum("gpus").alias("gpus"))
        .dropna()
        .collect()
    )
    offer_rows = offers.collect()
    allocations = []
    for model, class_rows in groupby(sorted(demand_classes), attrgetter("gpu_model")):
        class_rows, allocated_gpus = list(class_rows), Counter()
        offers_by_region = {
            row.region: Offer(row.free, row.price)
            for row in offer_rows
            if row.gpu_model == model
        }
        flows = solve_min_cost_flow(
            [Demand(row.gpus, row.price, row.targets) for row in class_rows],
            offers_by_region,
        )
        for (index, region), gpus in sorted(flows.items()):
            target = {
                "target_region": region,
                "target_price": offers_by_region[region].price,
            }
            gpu_range = {
                "first_card": allocated_gpus[index],
                "end_card": allocated_gpus[index] + gpus,
            }
            allocations.append(
                {key: class_rows[index][key] for key in _DEMAND_CLASS_KEYS}
                | target
                | gpu_range
            )
            allocated_gpus[index] += gpus
    if not allocations:
        return movable_pools.limit(0).withColumns(
            {"target_region": F.col("region"), "target_price": F.col("price")}
        )

    overlap = F.least(F.col("gpus_before") + F.col("gpus"), "end_card") - F.greatest(
        "gpus_before", "first_card"
    )
    return (
        with_running_counts(movable_pools, _DEMAND_CLASS_KEYS, ["pool_id"], ["gpus"])
        .join(literal_rows(movable_pools.sparkSession, allocations), _DEMAND_CLASS_KEYS)
        .withColumn("gpus", overlap)
        .filter(F.col("gpus") > 0)
        .select(*movable_pools.columns, "target_region", "target_price")
    )


def place_workloads(
    telemetry: DataFrame,
    pools: DataFrame,
    rules: DataFrame,
    events: DataFrame,
    planning: PlanningTables,
    span: DataFrame,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Recommend GPU placement, returning one row per active pool and target region with a ``decision``.

    Relocation is blocked by 'redundancy' (a standby, or part of a P0 service), 'committed' (not on-demand), 'silent'
    (no ``telemetry`` for ``stale_after_days``, so the workload is unknown), 'event' (a blocking event is active) or
    'residency' (no other region is approved). Remaining GPUs are labeled 'move' or 'no_cheaper_supply'. Available
    capacity is limited to provider offers and excludes regions with a capacity shortage.
    """
    span = materialize(span)
    offers = materialize(_filter_available_offers(planning.supply, events, span))
    workloads = _build_workloads(
        telemetry, pools, rules, events, span, stale_after_days
    )
    workloads = materialize(
        _with_target_regions(workloads, planning.allowed_regions, offers)
    )

    moves = find_cheapest_moves(workloads.filter(F.col("reason").isNull()), offers)
    outflows = moves.select(workloads.columns).withColumn("gpus", -F.col("gpus"))
    unmoved = (
        union_by_name([workloads, outflows])
        .groupBy(workloads.drop("gpus").columns)
        .agg(F.sum("gpus").alias("gpus"))
        .filter(F.col("gpus") > 0)
        .withColumns({"target_region": F.col("region"), "target_price": F.col("price")})
        .withColumn("decision", F.coalesce("reason", F.lit("no_cheaper_supply")))
    )
    monthly_savings = zero_if_null(
        F.col("gpus") * (F.col("price") - F.col("target_price")) * HOURS_PER_MONTH
    )
    return union_by_name([moves.withColumn("decision", F.lit("move")), unmoved]).select(
        *(
            "pool_id",
            *_SERVICE_KEYS,
            "gpu_model",
            "region",
            "target_region",
            "gpus",
            "decision",
        ),
        F.col("price").alias("hourly_price_usd"),
        F.col("target_price").alias("target_hourly_price_usd"),
        monthly_savings.alias("monthly_savings_usd"),
    )
