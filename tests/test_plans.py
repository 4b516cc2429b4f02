"""Tests for the jobs that write files: outputs, validation and crash recovery."""

from pathlib import Path

import pytest

from rackledger import errors
from rackledger.operators.reshape import literal_rows
from rackledger.plans import queries
from rackledger.plans.dashboard import require_unique_keys
from rackledger.service.queries import sla_compliance
from rackledger.sources.stored_table import StoredTable
from tests.support import Crash, assert_same_rows, snapshot_files, to_sorted_tuples
from tests.tables import at, feed_row, usage_row

# Synthetic CSV files that omit most of the schema's columns.
SPARSE_FILES = {
    "resource_usage": "usage_record_id,timestamp_utc,resource_pool_id,gpu_utilization_pct\n"
    f"A,{at(0)},pool_1,50\nA,{at(0)},pool_1,50.0\nB,{at(1)},POOL-1,60\nB-R,{at(1)},POOL-1,61\n",
    "cloud_billing": "billing_line_id,resource_pool_id,team_id\n1,POOL-1,team_b\n2,POOL-1,\n",
    "resource_inventory": "resource_pool_id,team_id,rack\nPOOL-1,TEAM-A, r 7 \n",
    "team_sla": "sla_id,interruptible_allowed\nrule_1, FALSE\n",
    "business_events": 'event_id,event_description\nNOTE-1,"two\nlines, ""quoted"""\n',
}


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name, text in SPARSE_FILES.items():
        (raw_dir / f"{name}.csv").write_text(text)
    return raw_dir


class TestDeliveries:
    STORED = [
        usage_row(usage_record_id="JAN", timestamp_utc=at(days=0)),
        usage_row(usage_record_id="FEB", timestamp_utc=at(days=40)),
        usage_row(usage_record_id="UNDATED", timestamp_utc=None),
    ]
    FEED = [
        feed_row(
            usage_row(
                usage_record_id="FEB-R", timestamp_utc=at(days=40), team_id="TEAM-B"
            ),
            delivery=1,
        ),
        feed_row(
            usage_row(usage_record_id="MAR-R", timestamp_utc=at(days=70)), delivery=1
        ),
        feed_row("a made-up line that was cut sho", delivery=2),
        feed_row(
            usage_row(usage_record_id="MAR", timestamp_utc=at(days=70)), delivery=2
        ),
        feed_row(STORED[2], delivery=2),
    ]

    @pytest.fixture
    def folder(self, folder_of):
        return folder_of(resource_usage=self.STORED, usage_feed=self.FEED)

    def test_crash_before_recording_delivery_causes_no_data_loss_or_duplicates(
        self, spark, folder, tmp_path, monkeypatch
    ):
        original_append = StoredTable.append

        def crash_on_delivery_log(table, rows, step=None):
            if "delivery_id" in rows.columns:
                raise Crash
            original_append(table, rows, step)

        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(StoredTable, "append", crash_on_delivery_log)
            queries.usage_incremental_merge(spark, folder, str(tmp_path))
        merged_df = queries.usage_incremental_merge(spark, folder, str(tmp_path))
        files_before_rerun = snapshot_files(tmp_path)
        queries.usage_incremental_merge(spark, folder, str(tmp_path))

        assert to_sorted_tuples(merged_df, "usage_record_id") == [
            ("FEB-R",),
            ("JAN",),
            ("MAR-R",),
            ("UNDATED",),
        ]
        assert len(list(tmp_path.glob("resource_usage/*/month=2024-01"))) == 1
        assert snapshot_files(tmp_path) == files_before_rerun

    def test_reprocesses_delivery_with_new_rows(self, spark, folder_of, tmp_path):
        for row_count in (1, 2):
            merged_df = queries.usage_incremental_merge(
                spark, folder_of(usage_feed=self.FEED[:row_count]), str(tmp_path)
            )

        assert to_sorted_tuples(merged_df, "usage_record_id") == [
            ("FEB-R",),
            ("MAR-R",),
        ]

    def test_refresh_rewrites_only_affected_months_and_is_idempotent(
        self, spark, folder, tmp_path
    ):
        refreshed_df = queries.monthly_usage_refresh(spark, folder, str(tmp_path))
        files_before_rerun = snapshot_files(tmp_path)

        assert to_sorted_tuples(
            refreshed_df, "usage_month", "team_id", "rows_before", "rows_after"
        ) == [
            ("2024-01", "TEAM-A", 1, 1),
            ("2024-02", "TEAM-A", 1, 0),
            ("2024-02", "TEAM-B", 0, 1),
            ("2024-03", "TEAM-A", 0, 1),
        ]
        assert len(list(tmp_path.glob("monthly_usage/*/month=2024-01"))) == 1
        assert_same_rows(
            queries.monthly_usage_refresh(spark, folder, str(tmp_path)), refreshed_df
        )
        assert snapshot_files(tmp_path) == files_before_rerun


def test_rejects_duplicate_dimension_key(spark):
    with pytest.raises(errors.DataError, match="dim_team has the key TEAM-A"):
        require_unique_keys(
            {"dim_team": literal_rows(spark, [{"team_id": "TEAM-A"}] * 2)}
        )
