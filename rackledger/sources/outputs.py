"""Output folder for a job's tables and reports."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from rackledger.operators.reshape import Parts
from rackledger.sources import files
from rackledger.sources.csv import read_written_csv, write_csv
from rackledger.sources.folders import write_partitioned
from rackledger.sources.workspace import run_concurrently, shared_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Writes named outputs, overwriting those of a previous run.

    Each write method reads its output back and returns it, so a job validates and returns the data it published.
    """

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, job: str) -> "OutputFolder":
        """Return the output folder at ``path``, defaulting to a new folder for the job on shared storage."""
        path = (
            str(path)
            if path
            else files.join(shared_folder(spark), f"{job}-{uuid.uuid4().hex}")
        )
        log.info("%s writes to %s", job, path)
        return cls(spark, path)

    def path_of(self, name: str) -> str:
        return files.join(self.path, name)

    def child(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path_of(name))

    def require_apart_from(self, input_dir: str) -> None:
        """Raise if this folder is ``input_dir``, since outputs would overwrite inputs with the same name."""
        if files.canonical(self.spark, input_dir) == files.canonical(
            self.spark, self.path
        ):
            raise ValueError(
                f"input and output folder must differ, but both are {self.path}"
            )

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        path = self.path_of(f"{name}.parquet")
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def parquet_in_folders(
        self, name: str, rows: Parts, by: str, partition_expr: Column
    ) -> DataFrame:
        path = self.path_of(f"{name}.parquet")
        write_partitioned(rows, path, by, partition_expr)
        return self.spark.read.schema(
            rows.rest.withColumn(by, partition_expr).schema
        ).parquet(path)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        path = self.path_of(f"{name}.csv")
        write_csv(df, path)
        return read_written_csv(self.spark, path, df.schema)

    def csv_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent reports concurrently."""
        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark, lambda name: self.csv(name, reports[name]), reports
                ),
            )
        )
