"""Savings analyses for a fleet, cached so that shared dependencies are computed only once."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from rackledger.cleaning.convert import normalized
from rackledger.costs.periods import PERIOD_COLUMNS
from rackledger.fleet import Fleet
from rackledger.planning import PlanningTables
from rackledger.savings.actions import plan_actions
from rackledger.savings.commitments import DEMAND_SCENARIOS
from rackledger.savings.migration import find_cheaper_models
from rackledger.savings.options import (
    HORIZON_DAYS,
    build_pool_options,
    build_relocation_options,
)
from rackledger.savings.placement import place_workloads
from rackledger.savings.sizing import size_pools
from rackledger.savings.surplus import compute_pool_surplus, price_surplus
from rackledger.service.rules import evaluate_sla
from rackledger.sources.workspace import run_concurrently, materialize

# Cleaned usage columns required for planning.
USAGE_COLUMNS = (
    *map(normalized, ("resource_pool_id", "team_id", "product_id")),
    *(
        "timestamp_utc",
        "workload_type",
        "allocated_gpu_count",
        "active_gpu_count",
        "memory_utilization_pct",
    ),
    *("business_volume", "volume_unit", "p95_latency_ms", "queue_time_seconds"),
)
# Cleaned billing columns required to price a pool's savings options.
BILLING_COLUMNS = (
    normalized("resource_pool_id"),
    *PERIOD_COLUMNS,
    "charge_type",
    "net_cost_usd",
)


@dataclass
class SavingsReview:
    """Cached savings analyses. Use a cleaned layer, as each one reads usage. ``scenarios`` must include 'base'."""

    fleet: Fleet
    planning: PlanningTables
    scenarios: Mapping[str, float] = field(default_factory=DEMAND_SCENARIOS.copy)
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self):
        if "base" not in self.scenarios:
            raise ValueError("the scenarios must include 'base'")
        self.pools, self.span = run_concurrently(
            self.planning.spark, materialize, [self.fleet.pools, self.fleet.usage_span]
        )

    def _side_by_side(self, *analysis_names: str) -> list[DataFrame]:
        return run_concurrently(
            self.planning.spark, lambda name: getattr(self, name), analysis_names
        )

    @cached_property
    def candidates(self) -> DataFrame:
        evaluated_usage = evaluate_sla(self.fleet.usage, self.pools, self.fleet.rules)
        return materialize(
            price_surplus(
                compute_pool_surplus(evaluated_usage, self.pools, self.fleet.events),
                self.fleet.ledger,
            )
        )

    @cached_property
    def migrations(self) -> DataFrame:
        return materialize(find_cheaper_models(self.fleet.usage, self.pools))

    @cached_property
    def sized(self) -> DataFrame:
        fleet = self.fleet
        return materialize(
            size_pools(
                fleet.usage,
                fleet.ledger,
                self.pools,
                fleet.rules,
                self.span,
                self.scenarios,
            )
        )

    @cached_property
    def placement(self) -> DataFrame:
        telemetry = self.fleet.reported_instants
        rules = self.fleet.rules
        events = self.fleet.events
        return materialize(
            place_workloads(
                telemetry, self.pools, rules, events, self.planning, self.span
            )
        )

    @cached_property
    def options(self) -> DataFrame:
        results = self._side_by_side("sized", "candidates", "migrations")
        return build_pool_options(
            *results, self.pools, self.planning, self.span, self.horizon_days
        )

    @cached_property
    def plan(self) -> DataFrame:
        *results, _ = self._side_by_side(
            "sized", "migrations", "placement", "candidates"
        )
        relocations = build_relocation_options(
            self.sized,
            self.placement,
            self.pools,
            self.planning,
            self.span,
            self.horizon_days,
        )
        options = self.options.unionByName(relocations)
        rules = self.fleet.rules
        return plan_actions(
            options,
            *results,
            self.pools,
            rules,
            self.span,
            self.scenarios,
            self.horizon_days
        )
