"""Tests for cleaning rules, cleaned-data invariants, and feed parsing."""

from datetime import datetime

import pytest

from rackledger import Fleet, errors
from rackledger.cleaning import queries
from rackledger.cleaning import usage as usage_rules
from rackledger.session import temporary_settings
from tests.support import (
    assert_same_rows,
    get_explain_plan,
    rows_of,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.tables import (
    at,
    billing_row,
    feed_row,
    pool_row,
    create_string_table,
    usage_row,
)


def get_cleaned_usage_ids(spark, folder_of, rows) -> list[str]:
    return sorted(
        row["usage_record_id"]
        for row in rows_of(queries.clean_usage(spark, folder_of(resource_usage=rows)))
    )


def test_deduplicates_on_typed_values_but_keeps_differently_spelled_ids(
    spark, folder_of
):
    row = usage_row(usage_record_id="A")
    reformatted = row | {
        "timestamp_utc": "2024-01-01T09:00:00+09:00",
        "allocated_gpu_count": "8.0",
        "queue_time_seconds": "",
    }

    assert get_cleaned_usage_ids(
        spark, folder_of, [row, row, reformatted, row | {"usage_record_id": "a"}]
    ) == ["A", "a"]


def test_revisions_supersede_originals_and_preserve_other_rows(spark, folder_of):
    ids_by_timestamp = {
        at(0): ["replaced", "also-replaced", "winner_r "],
        at(1): ["replaced-too", "rival1-R", "rival2-R"],
        at(2): ["plain1", "plain2"],
        at(3): ["alone-R"],
        None: ["undated", "undated-R"],
    }
    rows = [
        usage_row(usage_record_id=id_, timestamp_utc=ts)
        for ts, ids in ids_by_timestamp.items()
        for id_ in ids
    ]
    rows.append(
        usage_row(
            usage_record_id="replaced-despite-spelling", resource_pool_id=" pool_1"
        )
    )

    expected = sorted(
        row["usage_record_id"]
        for row in rows
        if "replaced" not in row["usage_record_id"]
    )
    assert get_cleaned_usage_ids(spark, folder_of, rows) == expected


def test_missing_and_unparseable_metrics_become_null_not_zero(spark, folder_of):
    data_dir = folder_of(
        resource_usage=[
            usage_row(
                p95_latency_ms="", gpu_utilization_pct="n/a", availability_pct=140
            )
        ]
    )

    cleaned_df = queries.clean_usage(spark, data_dir)

    assert to_sorted_tuples(
        cleaned_df, "p95_latency_ms", "gpu_utilization_pct", "availability_pct"
    ) == [(None, None, 140.0)]


def test_fleet_from_dataframes_uses_utc_regardless_of_session_time_zone(spark):
    rows = [usage_row(timestamp_utc="2024-01-31T20:00:00Z")]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Shanghai"}):
        usage_df = Fleet(
            lambda table: spark.createDataFrame(
                create_string_table(rows, table.columns)
            )
        ).usage

        assert to_sorted_tuples(usage_df, "timestamp_utc", "usage_month") == [
            (datetime(2024, 1, 31, 20), "2024-01")
        ]


def test_cleaning_is_idempotent(spark, small_dir):
    cleaned_df = Fleet.open(spark, small_dir).clean_usage

    assert_same_rows(usage_rules.clean_usage(cleaned_df), cleaned_df)


def test_cleaning_without_broadcast_matches_reference_sql_and_shuffles_rows_once(
    spark, rough_dir
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = queries.clean_usage(spark, rough_dir)

        assert "Broadcast" not in get_explain_plan(cleaned_df)
        assert (
            get_explain_plan(cleaned_df).count("Exchange") == 2
        ), "one for the rows and one for the revised keys"
        assert_same_rows(cleaned_df, run_reference_sql("clean_usage", rough_dir))


def test_pool_deduplication_keeps_entire_row_with_lowest_raw_id(spark, folder_of):
    rows = [
        pool_row(resource_pool_id="pool_1", gpu_count=4),
        pool_row(team_id=None),
        pool_row(resource_pool_id=" "),
    ]

    pools_df = queries.pool_records(spark, folder_of(resource_inventory=rows))

    assert to_sorted_tuples(
        pools_df, "team_id", "gpu_count", "failover_role", "inventory_rows"
    ) == [(None, 8, "None", 2)]


VALID_TABLES = {
    "resource_usage": [usage_row()],
    "cloud_billing": [billing_row()],
    "resource_inventory": [pool_row()],
}
INVALID_TABLES_BY_ERROR = {
    errors.DuplicateUsageKeyError: {"resource_usage": [usage_row(), usage_row()]},
    errors.UnattributedLineError: {
        "cloud_billing": [billing_row(team_id=None, resource_pool_id=None)]
    },
    errors.UnknownBillingPoolError: {
        "cloud_billing": [billing_row(resource_pool_id="POOL-9")]
    },
    errors.DuplicateInventoryPoolError: {
        "resource_inventory": [pool_row(), pool_row(resource_pool_id="pool_1")]
    },
}


def test_parses_feed_strictly_and_quarantines_malformed_lines(
    spark, folder_of, tmp_path
):
    # These lines are synthetic, and the malformed ones are intentional.
    empty_fields = "," * 15
    expected = {
        None: ("blank", None),
        "\ufeff  ": ("blank", None),
        f'\ufeff"usage_record_id"{empty_fields}': ("header", None),
        f" a {empty_fields}": ("ok", " a "),
        f'"a,""b"""{empty_fields}': ("ok", 'a,"b"'),
        f'""{empty_fields}': ("ok", None),
        '"' + '""' * 20_000 + f'"{empty_fields}': ("ok", '"' * 20_000),
        f"a{empty_fields},extra": ("malformed", None),
        f"a{empty_fields[1:]}": ("malformed", None),
        f'a"b{empty_fields}': ("malformed", None),
        f'"a"b{empty_fields}': ("malformed", None),
        f'"a{empty_fields}': ("malformed", None),
    }
    data_dir = folder_of(usage_feed=[feed_row(line) for line in expected])

    parsed_df = queries.feed_parse(spark, data_dir, str(tmp_path))

    assert [
        row[1:]
        for row in to_sorted_tuples(parsed_df, "line_id", "status", "usage_record_id")
    ] == list(expected.values())
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "malformed_lines.parquet")
    )
    malformed = [
        (line,) for line, (status, _) in expected.items() if status == "malformed"
    ]
    assert to_sorted_tuples(quarantined_df, "line_text") == sorted(malformed)
