"""Tests for pool sizing, cross-region placement and the combined savings plan."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache

import pytest

from rackledger.cli import main
from rackledger.plans.queries import management_review_run
from rackledger.savings import queries
from rackledger.savings.placement import HOURS_PER_MONTH
from rackledger.savings.transport import Demand, Offer, solve_min_cost_flow
from tests.support import run_reference_sql, to_sorted_tuples
from tests.tables import (
    at,
    billing_row,
    event_row,
    format_date_offset,
    pool_row,
    rule_row,
    usage_row,
    write_tables,
)

TODAY = date(2024, 3, 1)


def days_from_today(days: int) -> date:
    return TODAY + timedelta(days)


@pytest.mark.parametrize("seed", range(3))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    for _ in range(100):
        offers = {
            region: Offer(rng.randint(0, 4), rng.randint(1, 6)) for region in "abcd"
        }
        targets = [tuple(rng.sample("abcd", rng.randint(0, 3))) for _ in range(5)]
        demands = [
            Demand(rng.randint(1, 3), rng.randint(1, 9), allowed) for allowed in targets
        ]
        gpu_demands = [demand for demand in demands for _ in range(demand.gpus)]

        @cache
        def max_savings(gpu_index: int, free_slots: str) -> float:
            """Try the next GPU in place and in each allowed region. ``free_slots`` has one region letter per free GPU."""
            if gpu_index == len(gpu_demands):
                return 0
            move_savings = [
                gpu_demands[gpu_index].price
                - offers[target].price
                + max_savings(gpu_index + 1, free_slots.replace(target, "", 1))
                for target in set(free_slots) & set(gpu_demands[gpu_index].targets)
            ]
            return max([max_savings(gpu_index + 1, free_slots), *move_savings])

        moves = list(Counter(solve_min_cost_flow(demands, offers)).elements())

        capacity = Counter({region: offer.free for region, offer in offers.items()})
        assert all(region in demands[index].targets for index, region in moves)
        assert Counter(region for _, region in moves) <= capacity
        assert Counter(demands[index] for index, _ in moves) <= Counter(gpu_demands)
        savings = sum(
            demands[index].price - offers[region].price for index, region in moves
        )
        assert savings == max_savings(0, "".join(capacity.elements()))


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory) -> str:
    """Write one pool per test case. By default, each has eight GPUs at $4/hour (four active) and a $100 bill for one day.

    South offers ten GPUs at an average of $2/hour. West is cheaper, but has a capacity shortage.
    """
    cases = {
        "MOVES": {},
        "PARTLY": {},
        "RESERVED": {"procurement_model": "Reserved", "contract_id": "AGR-1"},
        "LOCKED": {"procurement_model": "SavingsPlan", "contract_id": "AGR-2"},
        "CRITICAL": {},
        "STANDBY": {"failover_role": "DR", "gpu_count": 3},
        "RESIDENT": {},
        "LAUNCHING": {},
        "SILENT": {"region": "west"},
        "UNHEARD": {"gpu_model": None},
    }
    ids = {
        name: {"resource_pool_id": name, "team_id": name, "product_id": name}
        for name in cases
    }
    prices = {"hourly_list_price_usd": 4, "effective_hourly_rate_usd": 4}
    usage_rows = [
        usage_row(**ids[name], timestamp_utc=at(days=20 if name == "SILENT" else 60))
        for name in list(cases)[:-1]
    ]
    sla_rules = [
        rule_row(**ids[name], business_owner="platform lead")
        for name in cases
        if name != "UNHEARD"
    ]
    sla_rules += [
        rule_row(**ids["CRITICAL"], region="south", priority_tier="P0"),
        rule_row(
            **ids["RESERVED"],
            effective_from=format_date_offset(30),
            min_spare_capacity_pct=20,
            priority_tier="P1"
        ),
    ]
    contract_terms = [
        ("agr_1", 200, 50.0),
        ("AGR-1", 200, 1.0),
        ("AGR-1", -100, 0.0),
        ("AGR-2", 100, float("nan")),
    ]
    supply_offers = [
        ("south", 5, 1.0),
        ("south", 5, 3.0),
        ("south", -9, 1.0),
        ("south", 9, None),
        ("west", 50, 1.0),
    ]
    estimates = [
        (None, action, 100.0, 5)
        for action in ("trim", "migrate", "relocate", "cancel", "expire")
    ]
    estimates += [
        ("moves", "relocate", 900.0, 1),
        ("MOVES", "relocate", 300.0, 45),
        ("MOVES", "relocate", -1.0, 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        resource_usage=[
            *usage_rows,
            usage_rows[0],
            usage_row(resource_pool_id=None),
            usage_row(timestamp_utc=None),
        ],
        cloud_billing=[billing_row(**ids[name]) for name in cases],
        resource_inventory=[
            pool_row(**ids[name], **prices) | overrides
            for name, overrides in cases.items()
        ],
        team_sla=sla_rules,
        business_events=[
            event_row(event_type="Launch", team_id="LAUNCHING"),
            event_row(event_type="Capacity", region="west"),
        ],
        commitment_contracts=[
            {
                "term_id": term_id,
                "contract_id": contract,
                "end_date": days_from_today(days),
                "cancellation_fee_usd": fee,
            }
            for term_id, (contract, days, fee) in enumerate(contract_terms)
        ],
        data_residency=[
            {"team_id": name.lower(), "product_id": name, "allowed_regions": regions}
            for name in cases
            for regions in (
                [["north"], None]
                if name == "RESIDENT"
                else [["south", None], ["west", "south"]]
            )
        ],
        gpu_supply=[
            {
                "region": region,
                "gpu_model": "G1-40GB",
                "available_gpus": gpus,
                "hourly_price_usd": price,
            }
            for region, gpus, price in supply_offers
        ],
        action_costs=[
            dict(
                zip(
                    [
                        "estimate_id",
                        "team_id",
                        "action",
                        "engineering_cost_usd",
                        "duration_days",
                    ],
                    (estimate_id, *row),
                )
            )
            for estimate_id, row in enumerate(estimates)
        ],
    )


def test_sizes_pools_for_peak_demand_plus_headroom(spark, fleet_dir):
    sizing_df = queries.pool_capacity_risk(spark, fleet_dir, {"base": 1, "double": 2})
    subset_df = sizing_df.filter("pool_id IN ('RESERVED', 'STANDBY', 'UNHEARD')").drop(
        "team_id", "gpu_count"
    )

    assert to_sorted_tuples(subset_df) == [
        ("RESERVED", "base", "P1", 20, 4, 5, "none", 100),
        ("RESERVED", "double", "P1", 20, 8, 10, "thin", 100),
        ("STANDBY", "base", "P2", 0, 4, 4, "overloaded", 100),
        ("STANDBY", "double", "P2", 0, 8, 8, "overloaded", 100),
        ("UNHEARD", "base", None, 0, None, None, "unknown", 100),
        ("UNHEARD", "double", None, 0, None, None, "unknown", 100),
    ]


def test_placement_respects_supply_and_leaves_pools_without_recent_usage_unchanged(
    spark, fleet_dir
):
    placement_df = queries.cross_region_placement(spark, fleet_dir)

    assert to_sorted_tuples(
        placement_df,
        "pool_id",
        "target_region",
        "gpus",
        "decision",
        "monthly_savings_usd",
    ) == [
        ("CRITICAL", "north", 8, "redundancy", 0),
        ("LAUNCHING", "north", 8, "event", 0),
        ("LOCKED", "north", 8, "committed", 0),
        ("MOVES", "south", 8, "move", 8 * 2 * HOURS_PER_MONTH),
        ("PARTLY", "north", 6, "no_cheaper_supply", 0),
        ("PARTLY", "south", 2, "move", 2 * 2 * HOURS_PER_MONTH),
        ("RESERVED", "north", 8, "committed", 0),
        ("RESIDENT", "north", 8, "residency", 0),
        ("SILENT", "west", 8, "silent", 0),
        ("STANDBY", "north", 3, "redundancy", 0),
        ("UNHEARD", "north", 8, "silent", 0),
    ]


def test_option_savings_are_a_share_of_billed_cost_from_effective_date(
    spark, fleet_dir
):
    options_df = queries.action_options(spark, fleet_dir).filter(
        "pool_id IN ('LOCKED', 'MOVES', 'RESERVED', 'UNHEARD')"
    )

    assert to_sorted_tuples(options_df) == [
        ("LOCKED", "expire", 4 / 8, 4, days_from_today(100), 50 * 265, 100),
        ("LOCKED", "keep", 0, 8, None, 0, 0),
        ("MOVES", "keep", 0, 8, None, 0, 0),
        ("MOVES", "trim", 4 * 4 / 100, 8, days_from_today(5), 16 * 360, 100),
        ("RESERVED", "cancel", 3 / 8, 5, days_from_today(5), 37.5 * 360, 100 + 3 * 50),
        ("RESERVED", "expire", 3 / 8, 5, days_from_today(200), 37.5 * 165, 100),
        ("RESERVED", "keep", 0, 8, None, 0, 0),
        ("UNHEARD", "keep", 0, 8, None, 0, 0),
    ]


def test_pool_savings_do_not_exceed_billed_cost_with_cli_overrides(
    spark, rough_dir, tmp_path
):
    output_path = str(tmp_path / "plan.parquet")
    override_args = [
        "--set",
        "horizon_days=200",
        "--set",
        'scenarios={"base": 1, "boom": 3}',
    ]
    assert (
        main(["run", "action_plan", rough_dir, *override_args, "--save", output_path])
        == 0
    )

    cost_by_pool = Counter()
    billed_days = defaultdict(set)
    columns = ["pool_id", "net_cost_usd", "usage_start_date", "usage_end_date"]
    for pool, net_cost, start_date, end_date in to_sorted_tuples(
        run_reference_sql("ledger_lines", rough_dir), *columns
    ):
        if None not in (net_cost, start_date, end_date) and start_date <= end_date:
            cost_by_pool[pool] += net_cost
            billed_days[pool].update(
                range(start_date.toordinal(), end_date.toordinal() + 1)
            )
    plan = to_sorted_tuples(
        spark.read.parquet(output_path), "pool_id", "savings_usd", "holds_in_boom"
    )
    assert len({pool for pool, _, _ in plan}) == len(plan) > 0
    assert all(
        0 < savings <= 200 * cost_by_pool[pool] / len(billed_days[pool])
        for pool, savings, _ in plan
    )
