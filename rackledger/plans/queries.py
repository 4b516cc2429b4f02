"""Pipeline entry points. Rerun with the same ``output_dir`` to refresh or resume a pipeline."""

from pyspark.sql import DataFrame, SparkSession

from rackledger.fleet import Fleet
from rackledger.plans import dashboard, incremental, publish, review
from rackledger.schema import BILLING, INVENTORY, TABLES, USAGE
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.tables import as_csv_folder, has_cleaned_layer, read_feed
from rackledger.sources.workspace import scratch_scope


def clean_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a validated, cleaned Parquet layer, and return published and quarantined row counts by disposition."""
    return publish.publish_layer(
        spark, data_dir, OutputFolder.at(spark, output_dir, "published").path
    )


def management_review_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning_dir: str | None = None,
) -> DataFrame:
    """Write chargeback, forecasts and the savings plan from one cleaned layer, and return their headline metrics."""
    return review.management_review(
        spark, data_dir, OutputFolder.at(spark, output_dir, "review").path, planning_dir
    )


def usage_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Merge newly delivered telemetry into the stored cleaned usage table, and return that table."""
    output = OutputFolder.at(spark, output_dir, "usage")
    table = incremental.open_usage_table(output, Fleet.open(spark, data_dir))
    incremental.merge_deliveries(table, read_feed(spark, data_dir), output, increments)
    return table.read()


def monthly_usage_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new deliveries, refresh the stored monthly usage summary, and return its original and restated values."""
    output = OutputFolder.at(spark, output_dir, "usage")
    table = incremental.open_usage_table(output, Fleet.open(spark, data_dir))
    incremental.refresh_summary(table, output)
    incremental.merge_deliveries(
        table, read_feed(spark, data_dir), output, increments=1
    )
    return incremental.build_restatement(incremental.refresh_summary(table, output))


def dashboard_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's fact and dimension tables, and return their control totals."""
    return dashboard.build_star_schema(
        Fleet.open(spark, data_dir), OutputFolder.at(spark, output_dir, "dashboard")
    )


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's monthly scorecard: cost, variance, unused commitment, utilization and service risk."""
    return dashboard.build_scorecard(Fleet.open(spark, data_dir))
