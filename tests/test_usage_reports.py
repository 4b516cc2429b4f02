"""Test usage, service and capacity reports against hand-calculated results. Day 0 is Monday, 1 January 2024."""

from datetime import date, datetime

from tests.tables import format_date_offset, pool, team_usage_row, rule_row


def hourly(pool_id: str, *overrides: dict) -> list[dict]:
    """Build a pool's usage rows for consecutive hours, one per dict of overrides."""
    return [
        team_usage_row(pool_id, "A", "X", 4, hour) | row_overrides
        for hour, row_overrides in enumerate(overrides)
    ]


def make_utilization_rows(pool_id: str, *values: float | None) -> list[dict]:
    return hourly(pool_id, *({"gpu_utilization_pct": value} for value in values))


def rule(**overrides) -> dict:
    return rule_row(team_id="A", product_id="X") | overrides


def test_pool_size_buckets_split_at_8_and_24_gpus(run):
    pools = [
        pool(f"P{gpu_count}", "A", "X", gpu_count=gpu_count)
        for gpu_count in (None, 7, 8, 23, 24)
    ]

    assert [row[2:] for row in run("pool_run_rate", resource_inventory=pools)] == [
        ("large", 1, 24, 2, 420_480),
        ("medium", 2, 31, 2, 543_120),
        ("small", 2, 7, 2, 122_640),
    ]


def test_daily_peak_is_earliest_max_hourly_total_not_sum_of_pool_peaks(run):
    pools = [pool("P", "A", "X"), pool("Q", "A", "X", end_date=format_date_offset(0))]
    readings = [
        ("P", 0, 6),
        ("Q", 0, -3),
        ("P", 1, 2),
        ("P", 1.5, 3),
        ("Q", 1, 5),
        ("P", 2, 8),
        ("Q", 50, 1),
    ]
    usage = [
        team_usage_row(pool_id, "A", "X", active, hour)
        for pool_id, hour, active in readings
    ]

    assert run(
        "daily_capacity_and_peak", resource_inventory=pools, resource_usage=usage
    ) == [
        (date(2024, 1, 1), "north", "G1-40GB", 2, 16, 8, 1),
        (date(2024, 1, 2), "north", "G1-40GB", 1, 8, None, None),
        (date(2024, 1, 3), "north", "G1-40GB", 1, 8, 1, 2),
    ]


def test_spare_capacity_is_checked_against_rule_effective_each_day(run):
    rules = [
        rule(min_spare_capacity_pct=25, effective_to=format_date_offset(0)),
        rule(min_spare_capacity_pct=50, effective_from=format_date_offset(1)),
    ]
    usage = [
        team_usage_row("P", "A", "X", active, hour)
        for hour, active in {0: 6, 1: 10, 2: None, 24: 6}.items()
    ]

    result = run(
        "spare_capacity_check",
        resource_inventory=[pool("P", "A", "X")],
        team_sla=rules,
        resource_usage=usage,
    )

    assert result == [("P", "2024-01", 3, 2, -25, 50)]


def test_critical_service_is_flagged_in_month_with_single_capacity_source(run):
    tables = {
        "resource_inventory": [
            pool("P", "A", "X"),
            pool("Q", "A", "X", region="south", procurement_model=None),
        ],
        "team_sla": [
            rule(priority_tier="P0", region=region) for region in ("north", "south")
        ],
        "resource_usage": [
            *hourly("P", {}),
            *hourly("Q", {}, {}, {}),
            team_usage_row("P", "A", "X", 4, day=31),
        ],
    }

    assert run("critical_service_concentration", **tables) == [
        ("A", "X", "2024-01", 32, 2, 0.75, 0.25, False, False),
        ("A", "X", "2024-02", 8, 1, 1, 1, True, True),
    ]


def test_alerts_are_deduplicated_per_hour_and_not_retracted_by_revisions(run):
    latencies = {
        "A": (0, 300),
        "A-R": (0, 100),
        "B": (0.5, 250),
        "C": (1, 200),
        "D": (2, None),
    }
    usage = [
        team_usage_row(
            "P", "A", "X", 4, hour, usage_record_id=record_id, p95_latency_ms=latency
        )
        for record_id, (hour, latency) in latencies.items()
    ]
    tables = {
        "resource_inventory": [pool("P", "A", "X")],
        "team_sla": [rule(sla_id="r")],
        "resource_usage": usage * 2,
    }

    assert run("stream_sla_alerts", **tables) == [
        ("P", datetime(2024, 1, 1), "latency", 300, "r", 200)
    ]


def test_demand_forecast_uses_daily_rates_and_is_floored_at_zero(run):
    # Daily averages are 10 requests and 3 GPU hours in January, and 20 requests and 2 GPU hours in February.
    months = [(0, 93, 310), (31, 58, 580)]
    usage = [
        team_usage_row("P", "A", "X", active, day=day, business_volume=volume)
        for day, active, volume in months
    ]

    assert run("demand_forecast", "horizon <= 3", resource_usage=usage) == [
        ("X", "requests", 1, "2024-03", 930, 31),
        ("X", "requests", 2, "2024-04", 1200, 0),
        ("X", "requests", 3, "2024-05", 1550, 0),
    ]


def test_idle_commitment_becomes_shortfall_when_pool_expires(run):
    pools = [
        pool("P", "A", "X"),
        pool(
            "Q",
            "A",
            "X",
            gpu_count=16,
            procurement_model="Reserved",
            end_date=format_date_offset(121),
        ),
    ]
    usage = [team_usage_row("P", "A", "X", 2), team_usage_row("P", "A", "X", 4, day=31)]

    assert run("capacity_outlook", resource_inventory=pools, resource_usage=usage) == [
        ("A", "north", 3, "2024-05", 10, 24, 16, 0, 6),
        ("A", "north", 6, "2024-08", 16, 8, 0, 8, 0),
    ]


def test_peak_shifting_reduces_peak_to_fixed_load_or_daily_mean(run):
    usage = [
        team_usage_row("P", "A", "X", fixed, day=day)
        for day, fixed in enumerate([6, 1])
    ]
    usage += [
        team_usage_row("Q", "A", "X", shiftable, day=day, workload_type="Batch")
        for day, shiftable in enumerate([18, 47])
    ]
    tables = {
        "resource_inventory": [
            pool("P", "A", "X"),
            pool("Q", "A", "X", workload_type="Batch"),
        ],
        "team_sla": [
            rule(workload_type=workload, interruptible_allowed="true")
            for workload in ("Inference", "Batch")
        ],
    }

    result = run("peak_shifting", resource_usage=usage, **tables)

    assert [row[3:] for row in result] == [(24, 18, 24, 6), (48, 47, 48, 2)]


def test_smaller_commitment_saves_at_base_demand_but_can_cost_more_at_high_demand(run):
    # A GPU costs $1/hour reserved and $2/hour on demand. Twelve are reserved, and ten are active for two hours.
    pools = [
        pool(
            "P",
            "A",
            "X",
            gpu_count=12,
            procurement_model="Reserved",
            effective_hourly_rate_usd=1,
        )
    ]
    usage = [team_usage_row("P", "A", "X", 10, hour) for hour in range(2)]

    assert [
        row[2:]
        for row in run(
            "scenario_compare", resource_inventory=pools, resource_usage=usage
        )
    ] == [
        ("base", 12, 10, 10, 24, 20, True),
        ("high", 12, 10, 13, 28, 32, False),
        ("low", 12, 10, 8, 24, 20, True),
    ]


def test_migration_selects_cheapest_gpu_model_with_enough_memory(run):
    # Each pool serves 1,000 requests in 4 GPU hours at 40% memory utilization.
    prices = {
        "P": ("BIG-80GB", 4),
        "Q": ("MID-32GB", 2),
        "R": ("TINY-16GB", 1),
        "S": ("UNSIZED", 0.5),
    }
    pools = [
        pool(pool_id, "A", "X", gpu_model=model, hourly_list_price_usd=price)
        for pool_id, (model, price) in prices.items()
    ]
    usage = [team_usage_row(pool_id, "A", "X", 4) for pool_id in prices]

    assert run(
        "gpu_migration_options", resource_inventory=pools, resource_usage=usage
    ) == [
        ("P", "requests", "BIG-80GB", "MID-32GB", 0.016, 0.008, 8),
        ("Q", "requests", "MID-32GB", "TINY-16GB", 0.008, 0.004, 4),
    ]
