"""Streaming results match batch results regardless of arrival order or where a run is interrupted."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rackledger.catalog import get_area_queries
from rackledger.errors import DataError
from rackledger.schema import EVENTS, USAGE
from rackledger.sources import files
from rackledger.sources.stored_table import StoredTable
from rackledger.sources.tables import as_csv_folder, read_feed
from rackledger.streaming import queries
from tests.support import Crash, assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.tables import (
    at,
    billing_row,
    event_row,
    feed_row,
    pool_row,
    rule_row,
    create_string_table,
    usage_row,
    write_tables,
)

STREAMING_QUERIES = get_area_queries("streaming")


@pytest.fixture(scope="module")
def troubled_dir(tmp_path_factory) -> str:
    """Write data for a high-utilization, high-latency pool around a month boundary.

    Every usage row has a late-arriving duplicate, and revisions arrive before their originals.
    """
    high_load = {"gpu_utilization_pct": 95, "p95_latency_ms": 300}
    originals = [
        usage_row(timestamp_utc=at(hour, days=30), **high_load)
        for hour in (20, 28, 22, 26, 24, 40)
    ]
    revision = originals[0] | {"usage_record_id": "FIX-R", "p95_latency_ms": 250}
    billing_rows = [
        billing_row(invoice_month=month, team_id=None)
        for month in ("2024-01", "2024-02", "pending")
    ]
    # The truncated record is synthetic.
    feed = [
        feed_row(record, delivery)
        for delivery in (1, 2, 1)
        for record in (originals[0], "cut,sho")
    ]
    return write_tables(
        tmp_path_factory.mktemp("troubled"),
        resource_usage=[revision, *originals, *originals, revision],
        cloud_billing=billing_rows * 3,
        resource_inventory=[pool_row()],
        team_sla=[rule_row()],
        business_events=[
            event_row(team_id="TEAM-A", start_timestamp_utc=at(hour, days=30))
            for hour in (0, 21, 27)
        ],
        usage_feed=feed,
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_batch_replay_after_first_commit_is_idempotent(
    spark, troubled_dir, tmp_path, monkeypatch, name
):
    commit = files.create_atomically

    def commit_then_crash(*args):
        commit(*args)
        if (tmp_path / "checkpoint" / "offsets" / "1").exists():
            raise Crash

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(files, "create_atomically", commit_then_crash)
        STREAMING_QUERIES[name](spark, troubled_dir, str(tmp_path), batches=2)
    resumed_df = STREAMING_QUERIES[name](spark, troubled_dir, str(tmp_path), batches=2)

    assert not resumed_df.isEmpty()
    assert_same_rows(resumed_df, run_reference_sql(name, troubled_dir))
    if name == "stream_feed_health":
        quarantine = StoredTable(
            str(tmp_path / "quarantine"), read_feed(spark, troubled_dir), "received_at"
        )
        assert quarantine.read().count() == 3


def test_streaming_csv_directory_matches_parquet(spark, small_dir):
    csv_dir = as_csv_folder(spark, small_dir, [USAGE])

    assert_same_rows(
        queries.stream_clean_usage(spark, csv_dir),
        run_reference_sql("clean_usage", small_dir),
    )


class StreamingSourceDir:
    """A source directory that simulates incremental file arrival."""

    def __init__(self, folder: Path):
        self.folder, self.numbers = folder, count()
        for table in (USAGE, EVENTS):
            (folder / f"{table.name}.parquet").mkdir(parents=True)

    def deliver(self, table, *rows: dict) -> None:
        """Write a Parquet file with an mtime a month before the previous file's, simulating an archive backfill."""
        file_index = next(self.numbers)
        path = self.folder / f"{table.name}.parquet" / f"{file_index}.parquet"
        pq.write_table(create_string_table(list(rows), table.columns), path)
        mtime = path.stat().st_mtime - file_index * 30 * 24 * 3600
        os.utime(path, (mtime, mtime))


def test_modified_single_file_source_raises_data_error(spark, tmp_path):
    def run_ledger_totals(row_count: int):
        data_dir = write_tables(
            tmp_path, cloud_billing=[billing_row() for _ in range(row_count)]
        )
        return queries.stream_ledger_totals(spark, data_dir, str(tmp_path / "out"))

    assert to_sorted_tuples(run_ledger_totals(1), "ledger_rows") == [(1,)]
    with pytest.raises(DataError, match="has changed"):
        run_ledger_totals(3)


@pytest.mark.parametrize(
    ("name", "days"),
    [
        ("stream_clean_usage", {15}),
        ("stream_saturation_sessions", {15}),
        ("stream_rolling_utilization", {14, 15}),
        ("stream_incident_telemetry", {14, 15, 16}),
    ],
)
def test_late_row_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, name, days
):
    source = StreamingSourceDir(tmp_path / "inbox")
    output_dir = tmp_path / "out"
    day_offsets = {*range(0, 366, 30), *range(162, 171)}
    source.deliver(
        USAGE,
        *(
            usage_row(timestamp_utc=at(12, day), gpu_utilization_pct=95)
            for day in day_offsets
        ),
    )
    STREAMING_QUERIES[name](spark, str(source.folder), str(output_dir))
    existing_partitions = set(output_dir.glob("*/*/day=*"))
    read_days = set()
    original_read = StoredTable.read
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda table, periods=None: read_days.update(periods or ())
        or original_read(table, periods),
    )

    source.deliver(
        USAGE, usage_row(timestamp_utc="2024-06-15T13:00:00Z", gpu_utilization_pct=95)
    )
    STREAMING_QUERIES[name](spark, str(source.folder), str(output_dir))

    written_days = {
        path.name.removeprefix("day=")
        for path in set(output_dir.glob("*/*/day=*")) - existing_partitions
    }
    assert (
        {"2024-06-15"}
        <= written_days
        <= read_days
        == {f"2024-06-{day}" for day in days}
    )


def test_late_reading_merges_sessions_across_month_boundary(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "inbox")

    def ingest_and_get_sessions(*hours):
        source.deliver(
            USAGE,
            *(
                usage_row(timestamp_utc=at(hour, days=30), gpu_utilization_pct=90)
                for hour in hours
            ),
        )
        result_df = queries.stream_saturation_sessions(
            spark, str(source.folder), str(tmp_path / "out")
        )
        return [
            (start.hour, end.hour, readings)
            for _, start, end, readings, _ in to_sorted_tuples(result_df)
        ]

    assert ingest_and_get_sessions(19, 20, 21, 25, 26) == [(19, 21, 3)]
    assert ingest_and_get_sessions(23, 20) == [(19, 2, 6)]


def test_incident_joins_telemetry_arriving_before_and_after_it(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "inbox")

    def run_incident_join():
        result_df = queries.stream_incident_telemetry(
            spark, str(source.folder), str(tmp_path / "out")
        )
        return to_sorted_tuples(result_df, "readings", "max_latency_ms")

    source.deliver(
        USAGE,
        usage_row(timestamp_utc=at(-1, days=31)),
        usage_row(timestamp_utc=at(-2, days=31)),
    )
    assert run_incident_join() == []
    source.deliver(EVENTS, event_row(team_id="team_a", start_timestamp_utc=at(days=31)))
    assert run_incident_join() == [(1, 100.0)]
    last_in_window = usage_row(timestamp_utc=at(24, days=31), p95_latency_ms=900)
    source.deliver(USAGE, last_in_window, usage_row(timestamp_utc=at(25, days=31)))
    assert run_incident_join() == [(2, 900.0)]
