"""Test helpers for running reference SQL, comparing results, and injecting job failures."""

import math
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rackledger.catalog import get_sql_definition
from rackledger.schema import FEED_NAME, PLANNING_SCHEMAS, TABLES


def run_reference_sql(
    name: str, data_dir: str | Path, select: str = "FROM result"
) -> pa.Table:
    """Run a SQL definition in DuckDB over raw Parquet tables. ``select`` can query its output as ``result``."""
    with duckdb.connect() as connection:
        for table in [*(table.name for table in TABLES), FEED_NAME, *PLANNING_SCHEMAS]:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(
            f"WITH result AS ({get_sql_definition(name)}) {select}"
        ).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in naive UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    rows = [tuple(row[column] for column in columns or row) for row in rows_of(result)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _close(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-8)
    return found == expected


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order and rows match, ignoring row order and floating-point noise."""
    found, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (found, expected)
    )
    assert (
        found.column_names == expected.column_names
    ), f"{found.column_names} != {expected.column_names}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in found.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> list:
        non_float_key = [
            (value is None, value)
            for name, value in row.items()
            if name not in float_columns
        ]
        return non_float_key + [
            (row[name] is None, row[name]) for name in float_columns
        ]

    for found_row, expected_row in zip(
        sorted(rows_of(found), key=sort_key), sorted(rows_of(expected), key=sort_key)
    ):
        assert all(
            map(_close, found_row.values(), expected_row.values())
        ), f"{found_row} != {expected_row}"


def get_explain_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Capturing ``explain`` output would mix up the plans of concurrent tests."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_executor_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the increase in an executor counter of a local session."""
    executor = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor.metricRegistry().counter(metric)
    before = counter.getCount()
    action()
    return counter.getCount() - before


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes written."""
    return measure_executor_metric(spark, "shuffleBytesWritten", action)


def snapshot_files(directory: str | Path) -> dict[Path, bytes]:
    """Map every file under a directory to its contents, so tests can check that nothing was modified."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


class Crash(Exception):
    """Raised to simulate a run being killed externally."""


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output while the block's jobs are running.

    Spark aborts a stage after four consecutive failures, so each job loses its shuffle output at most once. Raises
    ``AssertionError`` if no stage was retried.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_outputs() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.001):
            if (
                active_job_ids := set(status_tracker.getActiveJobsIds())
            ) and not active_job_ids & affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_job_ids |= active_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as thread_pool:
        future = thread_pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    jobs = filter(None, map(status_tracker.getJobInfo, future.result()))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(stage.currentAttemptId for stage in stages), "no stage had to run again"
