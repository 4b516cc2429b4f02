import os
import sys
from pathlib import Path

import pytest

from rackledger import build_session
from rackledger.catalog import get_all_queries
from tests.support import to_sorted_tuples
from tests.tables import create_dirty_copy, write_tables

JVM_OPTIONS = [
    # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop starts a process for every local file that it creates.
    "-Djdk.lang.Process.launchMechanism="
    + ("vfork" if sys.platform == "linux" else "posix_spawn"),
]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Create a copy of ``data_dir`` with reordered rows and extra nulls, unparseable values and duplicates."""
    return create_dirty_copy(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new data directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def run(spark, folder_of):
    """Return a helper that runs a query, applies an optional filter and returns sorted rows with floats rounded."""

    def run_query(name: str, where: str = "true", **tables) -> list[tuple]:
        rows = to_sorted_tuples(
            get_all_queries()[name](spark, folder_of(**tables)).filter(where)
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query
