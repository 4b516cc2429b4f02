"""Tests with rules and events that overlap heavily on a few days and scopes, covering ties and shared boundaries."""

import random

import pytest

from rackledger.catalog import get_all_queries
from tests.support import assert_same_rows, run_reference_sql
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

DAYS = 20


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(5)

    def random_date() -> str:
        return format_date_offset(rng.randrange(DAYS))

    def random_timestamp() -> str:
        return at(rng.choice([0, 12, 12.5]), days=rng.randrange(DAYS))

    owners = [
        {"resource_pool_id": f"POOL-{index}", "team_id": team}
        for index, team in enumerate([*"AABC", None])
    ]
    usage = [
        usage_row(**owner, timestamp_utc=at(hour), p95_latency_ms=rng.randrange(300))
        | {
            "gpu_utilization_pct": (
                95 if hour // 24 == 8 + 2 * index else rng.randrange(20, 23)
            )
        }
        for index, owner in enumerate(owners)
        for hour in range(0, (DAYS - index) * 24, 12)
    ]
    rules = [
        rule_row(
            team_id=team,
            effective_from=random_date(),
            effective_to=rng.choice(
                [random_date(), random_date(), random_date(), None]
            ),
        )
        | {
            "sla_id": f"RULE-{rng.random()}",
            "p95_latency_target_ms": rng.randrange(300),
        }
        for team in "A" * 150 + "B" * 6
    ]
    rules += [
        rule_row(
            team_id="C",
            effective_from=format_date_offset(start_day),
            effective_to=format_date_offset(start_day + 2),
        )
        for start_day in (0, 3, 9)
    ]
    events = [
        event_row(
            start_timestamp_utc=random_timestamp(),
            end_timestamp_utc=rng.choice(
                [random_timestamp(), random_timestamp(), None]
            ),
        )
        | {
            "team_id": rng.choice(["A", "B", None]),
            "product_id": rng.choice(["PRD-A", "PRD-B", " "]),
        }
        | {
            "region": rng.choice(["north", "south", None]),
            "event_type": "Incident" if index % 20 else "Launch",
        }
        for index in range(120)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        resource_usage=usage,
        cloud_billing=[
            billing_row(
                **owner, usage_start_date=random_date(), usage_end_date=random_date()
            )
            for owner in owners * 20
        ],
        resource_inventory=[pool_row(**owner) for owner in owners],
        team_sla=rules,
        business_events=events,
    )


@pytest.mark.parametrize(
    "name",
    [
        "usage_sla_match",
        "sla_rule_overlaps",
        "event_impact",
        "event_cost_exposure",
        "usage_anomalies",
        "savings_candidates",
    ],
)
def test_result_matches_naive_join_in_reference_sql(spark, crowded_dir, name):
    expected = run_reference_sql(name, crowded_dir)

    assert expected.num_rows > 1
    assert_same_rows(get_all_queries()[name](spark, crowded_dir), expected)


def test_event_impact_splits_usage_at_sub_hour_phase_boundaries(spark, folder_of):
    rng = random.Random(6)
    quarter_hours = [index / 4 for index in range(3 * 24 * 4)]
    usage = [
        usage_row(
            team_id=team, timestamp_utc=at(hour), p95_latency_ms=rng.randrange(300)
        )
        for team in ("A", "B", None)
        for hour in quarter_hours
    ]
    events = [
        event_row(
            team_id=team, start_timestamp_utc=at(start), end_timestamp_utc=at(end)
        )
        for team in ("A", "A", "A", "B", None, None)
        for start, end in [sorted(rng.sample(quarter_hours, 2))]
    ]
    data_dir = folder_of(
        resource_usage=usage, resource_inventory=[pool_row()], business_events=events
    )

    assert_same_rows(
        get_all_queries()["event_impact"](spark, data_dir),
        run_reference_sql("event_impact", data_dir),
    )
