"""Test queries on small datasets against hand-calculated results. Day 0 is Monday, 1 January 2024."""

from datetime import date

import pytest

from rackledger.catalog import get_all_queries
from rackledger.sources.csv import read_csv
from tests.support import to_sorted_tuples
from tests.tables import (
    at,
    billing_row,
    line,
    format_date_offset,
    pool,
    pool_row,
    team_usage_row,
    usage_row,
)

MONTH_STARTS = [0, 31, 60, 91, 121]
MONTH_DAYS = [31, 29, 31, 30, 31]

SHARED_POOL_TABLES = {
    "resource_inventory": [
        pool("P", "A", "X"),
        pool("Q", "B", "Y"),
        pool("S", "OPS", "PRD-SHARED"),
    ],
    "resource_usage": [
        team_usage_row("P", "A", "X", 6),
        team_usage_row("Q", "B", "Y", 2),
        team_usage_row("S", "OPS", "PRD-SHARED", 5),
    ],
    "cloud_billing": [
        line(
            "P",
            None,
            100,
            charge_type="Commitment",
            contract_id="K",
            billed_gpu_hours=100,
        ),
        line(
            "P",
            "A",
            80,
            charge_type="UnusedCommitment",
            contract_id="k",
            billed_gpu_hours=80,
        ),
        line(
            "Q", "B", 60, charge_type="Commitment", contract_id="K", billed_gpu_hours=60
        ),
        line("S", "OPS", 90, first=29, last=31),
        line(None, "B", 20, charge_type="Support"),
        line("UNKNOWN", None, 7),
        line("P", "A", 5, first=3, last=2),
        line("P", "A", None),
    ],
}


def test_each_driver_allocates_same_shared_cost_total(run):
    assert run("allocation_sensitivity", **SHARED_POOL_TABLES) == [
        ("2024-01", "X", 60, 40, 50, 40, 20),
        ("2024-01", "Y", 20, 40, 30, 40, 20),
    ]


def test_every_ledger_cost_is_assigned_to_one_cost_class(run):
    assert run("cost_split_direct_shared", **SHARED_POOL_TABLES) == [
        ("2024-01", "A", "direct", 100, 40.48583),
        ("2024-01", "B", "direct", 60, 24.291498),
        ("2024-01", "B", "shared_overhead", 20, 8.097166),
        ("2024-01", "OPS", "shared_platform", 60, 24.291498),
        ("2024-01", None, "unattributable", 7, 2.834008),
        ("2024-02", "OPS", "shared_platform", 30, 100),
        (None, "A", "direct", 5, 100),
    ]


def test_cost_change_decomposes_into_demand_efficiency_mix_and_rate(run):
    # (pool, month start day) -> (cost, allocated GPU hours, active GPU hours)
    monthly_metrics = {
        ("P", 0): (40, 10, 5),
        ("Q", 0): (20, 10, 5),
        ("P", 31): (100, 20, 8),
        ("Q", 31): (20, 10, 4),
    }
    tables = {
        "resource_inventory": [
            pool("P", "A", "X"),
            pool("Q", "A", "X", procurement_model=None),
        ],
        "cloud_billing": [
            line(pool_id, "A", cost, day)
            for (pool_id, day), (cost, _, _) in monthly_metrics.items()
        ],
        "resource_usage": [
            team_usage_row(
                pool_id, "A", "X", active, day=day, allocated_gpu_count=allocated
            )
            for (pool_id, day), (_, allocated, active) in monthly_metrics.items()
        ],
    }

    assert run("cost_driver_decomposition", **tables) == [
        ("A", "2024-02", 60, 120, 12, 18, 10, 20)
    ]


def test_each_cleaning_treatment_changes_only_dependent_metrics(run):
    duplicate_row = usage_row(
        gpu_utilization_pct=20, business_volume=1, availability_pct=None
    )
    month_end_overrides = {"timestamp_utc": at(20, days=30), "availability_pct": None}
    usage = [
        duplicate_row,
        duplicate_row,
        usage_row(**month_end_overrides, gpu_utilization_pct=80, business_volume=10),
        usage_row(
            **month_end_overrides,
            usage_record_id="FIX-R",
            gpu_utilization_pct=None,
            business_volume=100,
        ),
    ]
    tables = {"resource_usage": usage, "resource_inventory": [pool_row()]}
    billing_rows = [
        billing_row(team_id="team_a", net_cost_usd=30),
        billing_row(team_id=None, net_cost_usd=70),
    ]

    assert run(
        "audit_treatment_impact",
        "changed_figures > 0",
        cloud_billing=billing_rows,
        **tables,
    ) == [
        ("competing_records", "growth", "keep_revision", 1, 1, 10),
        ("competing_records", "utilization", "keep_revision", 1, 1, 30),
        ("incomplete_telemetry", "sla", "keep_null", 0, 1, 0),
        ("incomplete_telemetry", "utilization", "keep_null", 1, 1, 10),
        ("local_month", "growth", "use_utc", 1, 2, 100),
        ("missing_team", "cost", "fill_from_inventory", 1, 2, 70),
        ("nonstandard_id", "cost", "normalize", 1, 2, 30),
        ("repeated_record_id", "growth", "keep_one", 1, 1, 1),
    ]


# Hourly demand is 5, 3, 0 and 1 GPUs. A GPU hour costs $2 on demand, $1 reserved and $0.50 on a savings plan.
PROCUREMENT_TABLES = {
    "resource_inventory": [
        pool(
            "P",
            "A",
            "X",
            procurement_model="Reserved",
            effective_hourly_rate_usd=1,
            gpu_count=4,
            contract_id="K",
        ),
        pool(
            "OLD",
            "A",
            "X",
            procurement_model="SavingsPlan",
            effective_hourly_rate_usd=0.5,
            end_date=format_date_offset(-1),
        ),
        pool("OWN", "A", "X", procurement_model="Owned"),
    ],
    "resource_usage": [
        *(
            team_usage_row("P", "A", "X", gpus, hour)
            for hour, gpus in [(0, 5), (0, 2), (1, 3), (3, 1)]
        ),
        team_usage_row("OWN", "A", "X", 8),
    ],
    "commitment_contracts": [
        {"term_id": 1, "contract_id": "k", "end_date": date(2024, 3, 31)}
    ],
}


def test_commitment_sizing_selects_smallest_level_on_cost_tie(run):
    # Reserving 1, 2 or 3 GPUs costs $16 in total. The residual $8 and $4 of hourly spend cost the same
    # at any savings plan coverage from $4 to $8.
    assert run("commitment_mix", **PROCUREMENT_TABLES) == [
        ("north", "G1-40GB", 1, 6, 16, 18)
    ]
    assert run("savings_plan_level", **PROCUREMENT_TABLES) == [("north", 4, 8, 12)]


def test_reservations_can_lapse_or_be_resized_only_after_contract_term(run):
    forecast = run(
        "procurement_forecast",
        "scenario = 'base' AND horizon IN (2, 3)",
        **PROCUREMENT_TABLES,
    )

    # The four-hour demand profile is scaled by 186 for March and 180 for April.
    assert [row[3:] for row in forecast] == [
        ("lapse", 2, "2024-03", 4, 186, 8 * 186, 18 * 186),
        ("lapse", 3, "2024-04", 0, 9 * 180, 0, 18 * 180),
        ("renew", 2, "2024-03", 4, 186, 8 * 186, 18 * 186),
        ("renew", 3, "2024-04", 4, 180, 8 * 180, 18 * 180),
        ("resize", 2, "2024-03", 4, 186, 8 * 186, 18 * 186),
        ("resize", 3, "2024-04", 1, 6 * 180, 180, 16 * 180),
    ]


def test_backtests_forecast_final_spike_from_prior_months_only(run):
    # A linear fit to 1, 2, 3 predicts 4 regardless of later values; a fit to 1, 2, 3, 14 predicts 15 for May.
    months = list(zip(MONTH_STARTS, MONTH_DAYS, [1, 2, 3, 14]))
    tables = {
        "resource_inventory": [pool("P", "A", "X")],
        "cloud_billing": [line("P", "A", value, start) for start, _, value in months],
        "resource_usage": [
            team_usage_row(
                "P", "A", "X", value, day=start, business_volume=value * days
            )
            for start, days, value in months
        ],
    }

    assert [(row[1], *row[3:5]) for row in run("cost_forecast_backtest", **tables)] == [
        ("mean3", 1, 12),
        ("naive", 1, 11),
        ("trend", 1, 10),
    ]
    may_forecasts = run(
        "demand_capacity_scenarios",
        "horizon = 1 AND measure <> 'gpu_hours' AND scenario <> 'low'",
        **tables,
    )
    assert [(row[0], row[3], *row[5:7], *row[9:]) for row in may_forecasts] == [
        ("peak_gpus", "base", "2024-05", 15, 7, 0, 1, 10, 11),
        ("peak_gpus", "high", "2024-05", 15.45, 7.45, 0, 1, 10, 11),
        ("volume", "base", "2024-05", 15 * 31, None, None, 1, 10 * 30, 11 * 30),
        ("volume", "high", "2024-05", 478.95, None, None, 1, 10 * 30, 11 * 30),
    ]
    assert all(
        0 <= lower < forecast < upper
        for forecast, lower, upper in (row[6:9] for row in may_forecasts)
    )


def test_period_end_load_uses_baseline_of_same_pool_and_weekday(run):
    # Days 2, 9 and 30 are Wednesdays, and 88 is Friday, 29 March.
    usage = [
        team_usage_row("P", "A", "X", active, day=day)
        for day, active in [(2, 1), (9, 3), (3, 50), (30, 5), (88, 7)]
    ]
    usage += [
        team_usage_row("Q", "A", "X", 100, day=30),
        team_usage_row("P", "A", "X", None, day=16),
    ]

    assert run(
        "period_end_load",
        resource_usage=usage,
        resource_inventory=[pool(pool_id, "A", "X") for pool_id in "PQ"],
    ) == [
        ("A", "Inference", "month_end", 2, 105, 1, 2.5),
        ("A", "Inference", "ordinary", 3, 54, 3, 1),
        ("A", "Inference", "quarter_end", 1, 7, 0, None),
    ]


def test_smoothing_applies_final_residual_to_level_and_weekday_seasonality(run):
    # Only the 14th day has a nonzero residual (7), so all alphas tie and the smallest is selected.
    usage = [
        team_usage_row("P", "A", "X", 17 if day == 13 else 10, day=day)
        for day in range(14)
    ]

    forecast = run(
        "seasonal_demand_smoothing",
        resource_usage=[*usage, team_usage_row("P", "NEW", "X", 1, day=1)],
    )

    assert [row[-1] for row in forecast] == ([10.7] * 6 + [11.4]) * 4
    assert forecast[0][:4] == ("A", date(2024, 1, 15), 0.1, round(7**0.5, 6))


@pytest.mark.parametrize(
    ("name", "reports"),
    [
        ("audit_first_pass", {"usage_time_range": ("utc_months", ["1"])}),
        (
            "fleet_orientation",
            {"inventory_preview": ("resource_pool_id", ["P", "Q", "S"])},
        ),
        (
            "cost_forecast_scenarios",
            {
                "cost_forecast_assumptions": (
                    "monthly_growth_factor",
                    ["0.97", "1.0", "1.03"],
                )
            },
        ),
    ],
)
def test_job_writes_supplementary_reports(spark, folder_of, tmp_path, name, reports):
    get_all_queries()[name](spark, folder_of(**SHARED_POOL_TABLES), str(tmp_path))

    for report, (column, expected) in reports.items():
        assert [
            value
            for (value,) in to_sorted_tuples(
                read_csv(spark, str(tmp_path / f"{report}.csv")), column
            )
        ] == expected
    if name == "fleet_orientation":
        assert read_csv(spark, str(tmp_path / "inventory_columns.csv")).count() == 17
