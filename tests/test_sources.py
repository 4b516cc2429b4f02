"""Tests for CSV files, data directories, shared scratch space and stored tables."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rackledger import Fleet
from rackledger.audit.queries import fleet_orientation
from rackledger.errors import HeaderError
from rackledger.sources import files, stored_table
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.stored_table import StoredTable
from rackledger.sources.workspace import (
    run_concurrently,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.support import Crash, assert_same_rows, snapshot_files, to_sorted_tuples
from tests.tables import EDGE_CASE_STRINGS, create_string_table


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame(
        create_string_table(
            [{"a": text, "b": text} for text in EDGE_CASE_STRINGS], ["a", "b"]
        )
    )

    assert_same_rows(
        OutputFolder(spark, str(tmp_path)).csv("texts", df.coalesce(2)), df
    )


def test_csv_round_trip_preserves_types_and_values(spark, rough_dir, tmp_path):
    billing_df = Fleet.open(spark, rough_dir).clean_billing

    written_df = OutputFolder(spark, str(tmp_path)).csv("billing", billing_df)

    assert written_df.dtypes == billing_df.dtypes
    assert to_sorted_tuples(written_df) == to_sorted_tuples(billing_df)


def test_audit_rejects_header_that_differs_from_data_dictionary(spark, tmp_path):
    (tmp_path / "resource_inventory.csv").write_text(
        "team_id,resource_pool_id\nTEAM-A,POOL-1\n"
    )

    with pytest.raises(HeaderError, match="resource_inventory"):
        fleet_orientation(spark, str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))

    assert materialized_df.count() == 3
    shared_dir = files.canonical(spark, shared_folder(spark))
    assert all(
        files.canonical(spark, path).startswith(shared_dir)
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))

    with scratch_scope():
        scoped_paths = [
            df.inputFiles()[0]
            for df in run_concurrently(spark, materialize, [spark.range(3)] * 2)
        ]
        assert all(files.exists(spark, path) for path in scoped_paths)

    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert unscoped_df.count() == 3


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


class TestStoredTable:
    @pytest.fixture
    def rows(self, spark):
        def build(*months_and_amounts):
            values = [
                (month and datetime(2024, month, 15), amount)
                for month, amount in months_and_amounts
            ]
            return spark.createDataFrame(
                values, "at timestamp, amount bigint"
            ).coalesce(1)

        return build

    @pytest.fixture
    def reopen(self, rows, tmp_path):
        return lambda: StoredTable(str(tmp_path), rows(), "at")

    @staticmethod
    def add_up(df):
        return df.groupBy("at").agg(F.sum("amount").alias("amount"))

    def test_merge_rewrites_only_affected_partitions_and_skips_replayed_step(
        self, rows, reopen, tmp_path
    ):
        reopen().append(rows((1, 10), (2, 20), (None, 30)), step=0)
        january_files = reopen().read(["2024-01"]).inputFiles()
        files_before_merge = snapshot_files(tmp_path)

        for _ in range(2):
            reopen().merge(rows((2, 1), (3, 2), (None, 3)), self.add_up, step=1)

        assert_same_rows(reopen().read(), rows((1, 10), (2, 21), (3, 2), (None, 33)))
        assert_same_rows(reopen().read_version(1), rows((1, 10), (2, 20), (None, 30)))
        assert reopen().read(["2024-01"]).inputFiles() == january_files
        assert files_before_merge.items() <= snapshot_files(tmp_path).items()

    def test_compacts_partition_after_repeated_appends(self, rows, reopen, monkeypatch):
        monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PERIOD", 2)

        for amount in range(3):
            reopen().append(rows((1, amount)))

        assert_same_rows(reopen().read(), rows((1, 0), (1, 1), (1, 2)))
        assert (
            len({path.rpartition("/")[0] for path in reopen().read().inputFiles()}) == 1
        )

    def test_uncommitted_rows_are_not_visible(self, rows, reopen, monkeypatch):
        def crash_on_commit(*_):
            raise Crash

        reopen().append(rows((1, 10)))
        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(files, "create_atomically", crash_on_commit)
            reopen().merge(rows((1, 5)), self.add_up)

        assert_same_rows(reopen().read(), rows((1, 10)))

    def test_concurrent_writer_fails_on_commit_conflict(self, rows, reopen):
        first_writer, second_writer = reopen(), reopen()
        first_writer.append(rows((1, 10)))

        with pytest.raises(FileExistsError):
            second_writer.append(rows((1, 20)))
