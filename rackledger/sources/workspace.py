"""Scratch space on the cluster's shared storage, where intermediate tables survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rackledger.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rackledger-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit."""
    folder = files.TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function on exit. Results must not depend on them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics.
    """
    return materialize_and_cleanup(frame.sparkSession, lambda: frame)


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_df`` and delete its intermediate scratch tables."""
    path = files.join(scratch_folder(spark), "rows")
    with scratch_scope():
        frame = build_df()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small tables don't queue behind a large one."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
