"""Lookups built from the planning tables: contract terms, data residency, GPU supply and action cost estimates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.numeric import finite_or_null
from rackledger.functions.text import empty_to_null, normalize_id
from rackledger.operators.joins import prepare_skew_join_lookup
from rackledger.schema import PLANNING_SCHEMAS
from rackledger.sources import files

_MAX_ACTION_DAYS = 3650


@dataclass(frozen=True)
class PlanningTables:
    """Reader for the planning tables in a folder. Each lookup has one row per key and excludes invalid rows."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        path = files.join(self.folder, f"{name}.parquet")
        if not files.exists(self.spark, path):
            raise FileNotFoundError(
                f"{self.folder} lacks the planning table {name}.parquet"
            )
        df = self.spark.read.schema(PLANNING_SCHEMAS[name]).parquet(path)
        double_exprs = {
            column: finite_or_null(column)
            for column, dtype in df.dtypes
            if dtype == "double"
        }
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            double_exprs
            | {
                column: (normalize_id if column.endswith("_id") else empty_to_null)(
                    column
                )
                for column in string_columns
            }
        )

    @property
    def latest_terms(self) -> DataFrame:
        """The latest term of each contract: its ``term_end`` and, if cancellable, the ``fee_usd`` per GPU."""
        fee = F.col("cancellation_fee_usd")
        term = F.struct(
            F.col("end_date").alias("term_end"), F.when(fee >= 0, fee).alias("fee_usd")
        )
        latest = F.min_by(term, F.struct(-F.unix_date("end_date"), "term_id")).alias(
            "term"
        )
        terms = self._read("commitment_contracts").dropna(
            subset=["contract_id", "end_date"]
        )
        return prepare_skew_join_lookup(
            terms.groupBy("contract_id").agg(latest).select("contract_id", "term.*"),
            "contract_id",
        )

    @property
    def allowed_regions(self) -> DataFrame:
        """One row per team, product and ``region`` allowed by any data residency approval."""
        approved_region = F.explode("allowed_regions").alias("region")
        return (
            self._read("data_residency")
            .select("team_id", "product_id", approved_region)
            .dropna()
            .distinct()
        )

    @property
    def supply(self) -> DataFrame:
        """Available GPUs (``free``) and their weighted mean hourly ``price``, per region and GPU model."""
        gpus = F.col("available_gpus")
        price = F.col("hourly_price_usd")
        offers = (
            self._read("gpu_supply")
            .filter((gpus > 0) & (price > 0))
            .dropna(subset=["region", "gpu_model"])
        )
        return offers.groupBy("region", "gpu_model").agg(
            F.sum(gpus).alias("free"),
            F.round(F.sum(gpus * price) / F.sum(gpus), 6).alias("price"),
        )

    def with_estimates(self, actions: DataFrame) -> DataFrame:
        """Add ``engineering_cost_usd`` and ``duration_days`` by team and ``action``, dropping rows with no estimate.

        Uses the team's latest estimate, falling back to the company-wide default.
        """
        cost = F.col("engineering_cost_usd")
        days = F.col("duration_days")
        latest_estimates = (
            self._read("action_costs")
            .filter((cost >= 0) & days.between(0, _MAX_ACTION_DAYS))
            .groupBy("team_id", "action")
            .agg(F.max_by(F.struct(cost, days), "estimate_id").alias("own"))
        )
        defaults = latest_estimates.filter(F.col("team_id").isNull()).select(
            "action", F.col("own").alias("default")
        )
        return (
            actions.join(
                prepare_skew_join_lookup(latest_estimates, "team_id"),
                ["team_id", "action"],
                "left",
            )
            .join(defaults, "action", "left")
            .withColumn("estimate", F.coalesce("own", "default"))
            .dropna(subset="estimate")
            .select(*actions.columns, "estimate.*")
        )
