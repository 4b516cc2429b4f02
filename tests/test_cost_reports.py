"""Tests for cost reports on small ledgers with hand-calculated results. Days are offsets from 1 January 2024."""

from datetime import date

from tests.tables import at, line, pool, team_usage_row, rule_row

ONE_POOL = [pool("P", "A", "X")]
INVOICES = [
    *[line("P", "A", 100)] * 2,
    line("P", None, 300, invoice_month="2024-03"),
    line("P", "A", None, invoice_month="2024-04"),
    line("P", "a", 0, invoice_month="2024-05"),
    line("P", "A", 50, invoice_month=None),
    line("P", "A", 999, charge_type="UnusedCommitment"),
    line("P", "A", 999, charge_type=None),
]


def test_unattributable_costs_lists_all_reasons_and_does_not_flag_null_pool(run):
    lines = [
        line("gone", None, None, first=1, last=0, billing_line_id="a"),
        *[line("Q", None, 4, billing_line_id="b")] * 2,
        line(None, "A", 9, charge_type="Support"),
        line("gone", None, 9, charge_type="UnusedCommitment"),
    ]

    assert run(
        "unattributable_costs",
        cloud_billing=lines,
        resource_inventory=[pool("Q", "B", " ")],
    ) == [
        (
            "a",
            "2024-01",
            "Usage",
            "GONE",
            None,
            None,
            "no_team,unknown_pool,bad_period,no_amount",
        ),
        *[("b", "2024-01", "Usage", "Q", "B", 4, "no_product")] * 2,
    ]


def test_unit_cost_groups_by_unit_and_compares_only_adjacent_months(run):
    volumes = [
        (0, 100, "requests"),
        (1, 200, "requests"),
        (2, -5, "jobs"),
        (31, 1200, "requests"),
        (91, 10, "requests"),
    ]
    usage = [
        team_usage_row(
            "P", "A", "X", 4, day=day, business_volume=volume, volume_unit=unit
        )
        for day, volume, unit in volumes
    ]
    lines = [line("P", "A", 90), line("P", "A", 120, first=31)]

    assert run("unit_cost", resource_usage=usage, cloud_billing=lines) == [
        ("2024-01", "A", "X", "Inference", "jobs", 30, 0, None, None, None),
        ("2024-01", "A", "X", "Inference", "requests", 60, 300, 0.2, None, None),
        ("2024-02", "A", "X", "Inference", "requests", 120, 1200, 0.1, 2, 4),
        ("2024-04", "A", "X", "Inference", "requests", 0, 10, 0, None, None),
    ]


def test_billed_hours_are_reconciled_only_for_fully_metered_periods(run):
    usage = [team_usage_row("P", "A", "X", 4, hour) for hour in range(24)]
    usage.append(team_usage_row("P", "A", "X", 4, 0.5, allocated_gpu_count=10))
    billed = {
        "a": (194.5, 0),
        "b": (194.6, 0),
        "c": (193, 0),
        "d": (None, 0),
        "e": (194, 1),
        "reversed": (194, -1),
    }
    lines = [
        line("P", "A", 1, last=end_day, billing_line_id=line_id, billed_gpu_hours=hours)
        for line_id, (hours, end_day) in billed.items()
    ]

    assert run(
        "billed_vs_metered_hours", resource_usage=usage, cloud_billing=lines
    ) == [
        ("a", "P", 194.5, 194, 24, 24, "match"),
        ("b", "P", 194.6, 194, 24, 24, "overbilled"),
        ("c", "P", 193, 194, 24, 24, "underbilled"),
        ("d", "P", None, 194, 24, 24, "unknown"),
        ("e", "P", 194, 194, 24, 48, "incomplete"),
    ]


def test_daily_idle_cost_is_null_without_readings_and_zero_when_over_capacity(run):
    readings = [(0, 0, 2), (0, 1, 4), (0, 2, None), (2, 0, 20)]
    usage = [
        team_usage_row("P", "A", "X", active_gpus, hour, day)
        for day, hour, active_gpus in readings
    ]
    lines = [line("P", "A", 90, last=2)]

    assert run(
        "daily_idle_cost",
        resource_usage=usage,
        cloud_billing=lines,
        resource_inventory=ONE_POOL,
    ) == [
        ("P", date(2024, 1, 1), 30, 2, 0.375, 18.75),
        ("P", date(2024, 1, 2), 30, 0, None, None),
        ("P", date(2024, 1, 3), 30, 1, 1, 0),
    ]


def test_coverage_prorates_hours_across_months_and_excludes_owned_gpus(run):
    reserved = {"procurement_model": "Reserved"}
    lines = [
        line(
            "P",
            "A",
            None,
            first=30,
            last=31,
            charge_type="Commitment",
            billed_gpu_hours=100,
            **reserved,
        ),
        line(
            "P", "A", 4, charge_type="UnusedCommitment", billed_gpu_hours=10, **reserved
        ),
        line("Q", "A", 1, billed_gpu_hours=150),
        line("R", "A", 1, first=60, billed_gpu_hours=40, procurement_model="Owned"),
    ]

    assert run("procurement_coverage", cloud_billing=lines) == [
        ("2024-01", "A", 50, 0, 150, 0, 10, 4, 25, 20),
        ("2024-02", "A", 50, 0, 0, 0, 0, 0, 100, 0),
        ("2024-03", "A", 0, 0, 0, 40, 0, 0, None, None),
    ]


def test_half_utilized_contract_has_negative_savings_despite_discount(run):
    terms = {
        "procurement_model": "Reserved",
        "billed_gpu_hours": 100,
        "gross_cost_usd": 200,
    }
    lines = [
        line("P", "A", 120, contract_id="K-1", charge_type="Commitment", **terms),
        line("Q", "B", 120, contract_id="k_1", **terms),
        line("P", "A", 120, contract_id="K-1", charge_type="UnusedCommitment", **terms),
        line("R", "C", -9, contract_id="K-1", charge_type="Credit", **terms),
        line("P", "A", 120, contract_id="L", charge_type="UnusedCommitment", **terms),
    ]

    assert run("contract_utilization", cloud_billing=lines) == [
        ("K-1", 2, 2, 200, 100, 400, 240, 0.5, -40),
        ("L", 1, 1, 0, 100, 0, 0, None, None),
    ]


def test_shared_contracts_group_teams_transitively_without_conflating_team_and_contract_ids(
    run,
):
    edges = [
        ("A", "K", 8),
        ("B", "K", 8),
        ("B", "L", 8),
        ("C", "L", -2),
        ("K", "A", 4),
        ("D", None, 8),
    ]
    pools = [
        pool(f"P{index}", team, "X", contract_id=contract, gpu_count=gpu_count)
        for index, (team, contract, gpu_count) in enumerate(edges)
    ]

    connected_teams = [(team, "A", 3, 2, 24) for team in "ABC"]
    assert run("contract_team_groups", resource_inventory=pools) == [
        *connected_teams,
        ("K", "K", 1, 1, 4),
    ]


def test_scorecard_forecasts_from_three_months_and_has_null_metrics_without_usage(run):
    lines = [
        line("P", "A", net_cost, start_day)
        for start_day, net_cost in {0: 100, 31: 200, 60: 300, 91: 250}.items()
    ]
    tables = {
        "resource_inventory": ONE_POOL,
        "cloud_billing": [*lines, line("P", "A", 30, charge_type="UnusedCommitment")],
        "team_sla": [rule_row(team_id="A", product_id="X", min_spare_capacity_pct=25)],
        "resource_usage": [
            team_usage_row(
                "P",
                "A",
                "X",
                7,
                0,
                gpu_utilization_pct=90,
                allocated_gpu_count=24,
                p95_latency_ms=201,
            ),
            team_usage_row("P", "A", "X", 6, 1),
            *(
                team_usage_row(
                    "P",
                    "A",
                    "X",
                    1,
                    hour,
                    gpu_utilization_pct=None,
                    p95_latency_ms=None,
                )
                for hour in (2, 3)
            ),
        ],
    }

    assert run("monthly_scorecard", **tables) == [
        ("2024-01", 100, None, None, None, 30, 80, 0.5, 0.25),
        ("2024-02", 200, 100, None, None, 0, None, None, None),
        ("2024-03", 300, 200, None, None, 0, None, None, None),
        ("2024-04", 250, 300, 200, 25, 0, None, None, None),
    ]
