"""Tests for the event-adjusted forecast, using histories with known future values."""

from collections import Counter
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from rackledger import Fleet
from rackledger.forecast.adjusted import forecast_with_event_adjustment
from rackledger.forecast.queries import event_adjusted_forecast
from rackledger.plans.publish import publish_layer
from tests.support import rows_of, run_reference_sql, to_sorted_tuples
from tests.tables import (
    at,
    billing_row,
    event_row,
    format_date_offset,
    pool_row,
    usage_row,
    write_tables,
)

# The history covers 1 January to 30 June, so the first forecast month is July.
DAYS = 182
DAYS_IN_JULY = 31

GPUS_BY_TEAM = {
    "SPIKE": lambda day: 40 if 170 <= day <= 179 else 10,
    "STEP": lambda day: 30 if day >= 150 else 10,
    "GROWTH": lambda day: 10 + day / 10,
    "FRESH": lambda day: 20 if day >= DAYS - 2 else 10,
    "WEEK": lambda day: (20 if day >= DAYS - 7 else 10) + day % 7 - 3,
    "VAGUE": lambda day: 90 if 160 <= day <= 162 else 10,
    "OPEN": lambda day: 20 if day >= 160 else 10,
    "ALWAYS": lambda day: 10,
}
EVENTS = [
    event_row(
        event_type="Campaign",
        team_id="spike",
        start_timestamp_utc=at(5, 170),
        end_timestamp_utc=at(5, 179),
    ),
    event_row(
        event_type="Customer",
        team_id="STEP",
        region="north",
        start_timestamp_utc=at(days=150),
    ),
    event_row(
        event_type="Customer",
        team_id="GROWTH",
        region="elsewhere",
        start_timestamp_utc=at(days=150),
    ),
    event_row(
        event_type="Pricing", team_id="FRESH", start_timestamp_utc=at(days=DAYS - 2)
    ),
    event_row(
        event_type="Pricing", team_id="WEEK", start_timestamp_utc=at(days=DAYS - 7)
    ),
    event_row(
        event_type="Incident",
        team_id="VAGUE",
        start_timestamp_utc=at(days=160),
        end_timestamp_utc="soon",
    ),
    event_row(event_type="Campaign", team_id="OPEN", start_timestamp_utc=at(days=160)),
    event_row(
        event_type="Incident",
        team_id="ALWAYS",
        start_timestamp_utc=at(days=-9),
        end_timestamp_utc=at(days=999),
    ),
    event_row(
        event_type="Incident",
        start_timestamp_utc=at(days=9),
        end_timestamp_utc=at(days=8),
    ),
    event_row(event_type="Launch", start_timestamp_utc="next week"),
]


@pytest.fixture(scope="module")
def forecast(spark, tmp_path_factory):
    history = [
        (team, day, gpus_for_day(day))
        for team, gpus_for_day in GPUS_BY_TEAM.items()
        for day in range(DAYS)
    ]
    usage_rows = [
        usage_row(team_id=team, timestamp_utc=at(days=day), active_gpu_count=gpus)
        for team, day, gpus in history
    ]
    billing_rows = [
        billing_row(
            team_id=team,
            usage_start_date=format_date_offset(day),
            usage_end_date=format_date_offset(day),
            net_cost_usd=2 * gpus,
        )
        for team, day, gpus in history
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("history"),
        resource_usage=[*usage_rows, usage_rows[0], usage_row(timestamp_utc=None)],
        cloud_billing=[
            *billing_rows,
            billing_row(usage_end_date=None),
            billing_row(net_cost_usd="n/a"),
        ],
        resource_inventory=[pool_row()],
        business_events=EVENTS,
    )
    return {
        (row["team_id"], row["horizon"]): row
        for row in rows_of(event_adjusted_forecast(spark, input_dir))
    }


def test_forecasts_six_months_per_team(forecast):
    assert {key: row["forecast_month"] for key, row in forecast.items()} == {
        (team, horizon): f"2024-{6 + horizon:02d}"
        for team in GPUS_BY_TEAM
        for horizon in range(1, 7)
    }


def test_excludes_campaign_spike_from_trend(forecast):
    july = forecast["SPIKE", 1]

    assert (july["forecast_gpu_hours"], july["forecast_cost_usd"]) == pytest.approx(
        (10 * DAYS_IN_JULY, 20 * DAYS_IN_JULY)
    )
    assert july["excluded_days"] == 10
    assert july["unadjusted_gpu_hours"] > 1.5 * july["forecast_gpu_hours"]


def test_treats_new_customer_as_level_shift(forecast):
    july = forecast["STEP", 1]
    december = forecast["STEP", 6]

    assert (
        july["forecast_gpu_hours"]
        == december["forecast_gpu_hours"]
        == pytest.approx(30 * DAYS_IN_JULY)
    )
    assert july["lasting_changes"] == 1


def test_extrapolates_linear_growth_and_ignores_events_in_other_regions(forecast):
    july = forecast["GROWTH", 1]

    expected_gpu_hours = sum(
        map(GPUS_BY_TEAM["GROWTH"], range(DAYS, DAYS + DAYS_IN_JULY))
    )
    assert july["forecast_gpu_hours"] == pytest.approx(expected_gpu_hours)
    assert july["lasting_changes"] == 0


@pytest.mark.parametrize("team", ["FRESH", "WEEK", "OPEN"])
def test_applies_level_shift_regardless_of_recency(forecast, team):
    assert forecast[team, 1]["forecast_cost_usd"] == pytest.approx(
        40 * DAYS_IN_JULY, rel=0.01
    )
    assert forecast[team, 1]["lasting_changes"] == 1


@pytest.mark.parametrize("team", ["VAGUE", "ALWAYS"])
def test_no_level_shift_when_incident_has_unparseable_end_or_spans_full_history(
    forecast, team
):
    assert forecast[team, 1]["forecast_gpu_hours"] == pytest.approx(10 * DAYS_IN_JULY)
    assert forecast[team, 1]["lasting_changes"] == 0


def test_published_layer_distinguishes_open_ended_event_from_unparseable_end(
    spark, folder_of, tmp_path
):
    events = [
        event_row(event_id="open"),
        event_row(event_id="vague", end_timestamp_utc="soon"),
    ]
    raw_dir = folder_of(
        resource_usage=[usage_row()],
        resource_inventory=[pool_row()],
        business_events=events,
    )

    publish_layer(spark, raw_dir, str(tmp_path))

    for fleet in (
        Fleet.open(spark, str(tmp_path)),
        Fleet.open(spark, raw_dir).cleaned_once(),
    ):
        assert to_sorted_tuples(fleet.events, "event_id", "open_ended") == [
            ("open", True),
            ("vague", False),
        ]


def test_beats_unadjusted_and_naive_forecasts_on_holdout_months(spark, data_dir):
    fleet = Fleet.open(spark, data_dir)
    train_span_df = fleet.usage_span.withColumn(
        "last_day", F.last_day(F.add_months("last_day", -6))
    )
    actual_costs = Counter()
    for *team_month, cost in to_sorted_tuples(
        run_reference_sql("usage_month_cost", data_dir),
        "team_id",
        "usage_month",
        "cost_usd",
    ):
        actual_costs[tuple(team_month)] += cost

    forecasts = rows_of(
        forecast_with_event_adjustment(
            fleet.ledger, fleet.usage, fleet.pools, fleet.events, train_span_df
        )
    )

    def total_absolute_error(predict) -> float:
        return sum(
            abs(predict(row) - actual_costs[row["team_id"], row["forecast_month"]])
            for row in forecasts
        )

    last_train_month = f"{train_span_df.first().last_day:%Y-%m}"
    assert total_absolute_error(itemgetter("forecast_cost_usd")) < total_absolute_error(
        itemgetter("unadjusted_cost_usd")
    )
    assert total_absolute_error(itemgetter("forecast_cost_usd")) < total_absolute_error(
        lambda row: actual_costs[row["team_id"], last_train_month]
    )
