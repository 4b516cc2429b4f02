"""A versioned Parquet table, partitioned by day or month, with atomic partition-level updates."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.operators.reshape import Parts, empty_like
from rackledger.session import temporary_settings
from rackledger.sources import files
from rackledger.sources.folders import write_partitioned

Transform = Callable[[DataFrame], DataFrame]
Combine = Callable[[DataFrame], DataFrame | Parts]

MAX_FOLDERS_PER_PERIOD = 100

_PARTITIONS_PER_TASK = 32
_PARTITION_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}
# Small writes spanning many days are dominated by file-open overhead, so avoid coalescing them into one task.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class StoredTable:
    """A single-writer table with the schema of ``template_df``, partitioned ``by`` the day or month of ``time_col``.

    An update writes its rows to a new folder, then commits a manifest listing the folders of every partition (period).
    Other partitions' files aren't touched, and a run that fails before the commit leaves the table unchanged.
    Pass a ``step``, such as a streaming batch id, to make an update idempotent: already committed steps are skipped.
    """

    def __init__(
        self,
        folder: str,
        template_df: DataFrame,
        time_col: Column | str,
        by: str = "month",
    ):
        self._spark = template_df.sparkSession
        self._like = template_df
        self._folder = folder
        self._by = by
        self._period = F.coalesce(
            F.date_format(time_col, _PARTITION_FORMATS[by]), F.lit("undated")
        ).alias(by)
        self._commits = files.join(folder, "_commits")
        commit_files = [
            name
            for name in files.list_names(self._spark, self._commits)
            if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=0
        )
        self._commit = self._read_commit(self.version)

    def has_applied(self, step: int | None) -> bool:
        return step is not None and step <= self._commit["step"]

    def periods(self, changed_after: int = 0) -> list[str]:
        """Return the non-empty partitions, optionally only those written after version ``changed_after``."""
        return sorted(
            {
                part["period"]
                for part in self._commit["parts"]
                if part["version"] > changed_after
            }
        )

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` belong to."""
        if not self._commit["parts"]:
            return []
        return sorted(
            {row[0] for row in rows.select(self._period).distinct().collect()}
            & set(self.periods())
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later updates don't affect the result."""
        parts = self._commit["parts"]
        return self._read_parts(
            [
                part
                for part in parts
                if partitions is None or part["period"] in partitions
            ]
        )

    def read_version(self, version: int) -> DataFrame:
        return self._read_parts(self._read_commit(version)["parts"])

    def read_last_update(self) -> DataFrame:
        """Read all rows written by the latest commit."""
        return self._read_parts(
            [part for part in self._commit["parts"] if part["version"] == self.version]
        )

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame | Parts,
        step: int | None = None,
    ) -> None:
        """Drop the existing data in ``partitions`` and add ``rows`` in a single commit."""
        if self.has_applied(step):
            return
        version = self.version + 1
        version_folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        path = files.join(self._folder, version_folder)
        session = (rows.settled if isinstance(rows, Parts) else rows).sparkSession
        with temporary_settings(session, _SMALL_WRITE_CONF):
            write_partitioned(
                rows.select(*self._like.columns), path, self._by, self._period
            )

        retained_parts = [
            part for part in self._commit["parts"] if part["period"] not in partitions
        ]
        new_parts = [
            {
                "period": name.partition("=")[2],
                "version": version,
                "path": files.join(version_folder, name),
            }
            for name in files.list_names(self._spark, path)
            if name.startswith(f"{self._by}=")
        ]
        commit = {
            "step": self._commit["step"] if step is None else step,
            "parts": retained_parts + new_parts,
        }
        files.create_atomically(
            self._spark, self._commits, f"{version}.json", json.dumps(commit)
        )
        self.version, self._commit = version, commit

    def append(self, rows: DataFrame, step: int | None = None) -> None:
        """Append rows, compacting any partition that has reached ``MAX_FOLDERS_PER_PERIOD`` folders."""
        folder_counts = Counter(part["period"] for part in self._commit["parts"])
        to_compact = [
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PERIOD
        ]
        self.replace(
            to_compact,
            rows.select(self._like.columns).unionByName(self.read(to_compact)),
            step,
        )

    def merge(
        self, updates: DataFrame, combine: Combine, step: int | None = None
    ) -> None:
        """Upsert: rewrite the affected partitions by applying ``combine`` to the union of their rows and ``updates``."""
        if not self.has_applied(step):
            partitions = self.periods_of(updates)
            self.replace(
                partitions, combine(self.read(partitions).unionByName(updates)), step
            )

    def refresh_from(self, source: "StoredTable", aggregate: Transform) -> None:
        """Incrementally refresh an aggregate of ``source``, recomputing only partitions changed since the last refresh."""
        partitions = source.periods(changed_after=self._commit["step"])
        self.replace(
            partitions, aggregate(source.read(partitions)), step=source.version
        )

    def _read_commit(self, version: int) -> dict:
        if version == 0:
            return {"step": -1, "parts": []}
        return json.loads(
            files.read_text(self._spark, files.join(self._commits, f"{version}.json"))
        )

    def _read_parts(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return empty_like(self._like)
        paths = [files.join(self._folder, part["path"]) for part in parts]
        # Cap the listing parallelism, or Spark would launch one task per folder just to list it.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                len(paths) // _PARTITIONS_PER_TASK + 1
            )
        }
        with temporary_settings(self._spark, listing_conf):
            return self._spark.read.schema(self._like.schema).parquet(*paths)
