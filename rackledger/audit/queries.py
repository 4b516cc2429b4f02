"""Audit entry points. Queries that audit the source files as delivered export Parquet input to CSV first."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rackledger.audit import issues, passes, profile, treatments
from rackledger.fleet import Fleet
from rackledger.operators.reshape import union_by_name
from rackledger.operators.sampling import stratified_sample
from rackledger.schema import (
    BILLING,
    EVENTS,
    INVENTORY,
    SLA,
    TABLES,
    USAGE,
    Table,
    get_table,
)
from rackledger.sources.outputs import OutputFolder
from rackledger.sources.tables import (
    as_csv_folder,
    require_declared_header,
    require_raw_folder,
)
from rackledger.sources.workspace import scratch_scope


def _read_source_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> passes.RawTables:
    raw = Fleet.open(spark, as_csv_folder(spark, data_dir, tables)).raw_tables(*tables)
    for table, df in raw.items():
        require_declared_header(df, table)
    return raw


@scratch_scope()
def _run_audit_pass(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    audit: Callable,
    *tables: Table
) -> DataFrame:
    reports = audit(passes.AuditedTables(_read_source_tables(spark, data_dir, *tables)))
    result, *_ = (
        OutputFolder.at(spark, output_dir, "audit").csv_reports(reports).values()
    )
    return result


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five source files: type, blanks, distinct values and time range."""
    return profile.profile_columns(_read_source_tables(spark, data_dir, *TABLES))


def fleet_orientation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize inventory pool and GPU counts by group. Also write the inventory schema and a preview."""
    inventory = _read_source_tables(spark, data_dir, INVENTORY)[INVENTORY]
    reports = {
        "fleet_orientation": profile.summarize_fleet(inventory),
        "inventory_columns": profile.get_declared_columns(inventory, INVENTORY),
        "inventory_preview": profile.preview(inventory),
    }
    return OutputFolder.at(spark, output_dir, "audit").csv_reports(reports)[
        "fleet_orientation"
    ]


def audit_first_pass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run audit pass 1: check all five files for duplicates, blanks, invalid values and unmatched pools."""
    return _run_audit_pass(spark, data_dir, output_dir, passes.first_pass, *TABLES)


def audit_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run audit pass 2: classify duplicates and measure how id normalization improves inventory match rates."""
    return _run_audit_pass(
        spark,
        data_dir,
        output_dir,
        passes.detail_pass,
        USAGE,
        BILLING,
        INVENTORY,
        EVENTS,
    )


def audit_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run audit pass 3: break down blanks by workload and charge type, and compare rows with duplicate ids."""
    return _run_audit_pass(
        spark, data_dir, output_dir, passes.context_pass, USAGE, BILLING, INVENTORY, SLA
    )


def audit_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run audit pass 4: report the evidence supporting each cleaning rule."""
    return _run_audit_pass(
        spark, data_dir, output_dir, passes.resolution_pass, USAGE, BILLING, INVENTORY
    )


def audit_issue_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List data quality issues with their severity, affected row count and an example record id."""
    report = issues.build_issue_report(
        Fleet.open(spark, data_dir).raw_tables(USAGE, BILLING, EVENTS)
    )
    return OutputFolder.at(spark, output_dir, "audit").csv("audit_issue_list", report)


def audit_treatment_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each audit issue's treatment and how many cost, utilization, SLA and growth metric values it affects."""
    require_raw_folder(spark, data_dir)
    fleet = Fleet.open(spark, data_dir)
    impact = treatments.compute_treatment_impact(
        fleet.typed(USAGE), fleet.clean_billing
    )
    return OutputFolder.at(spark, output_dir, "audit").csv(
        "audit_treatment_impact", impact
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_stratum: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of raw telemetry for manual review, stratified equally by workload and status."""
    usage = Fleet.open(spark, data_dir).raw(USAGE)
    sample = stratified_sample(
        usage, ["workload_type", "telemetry_status"], rows_per_stratum, seed
    )
    return OutputFolder.at(spark, output_dir, "audit").csv("audit_sample", sample)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for numeric columns in cleaned usage, billing and inventory."""
    fleet = Fleet.open(spark, data_dir)
    return profile.describe_numeric_columns(
        {
            USAGE: fleet.clean_usage,
            BILLING: fleet.charges,
            INVENTORY: fleet.pool_records,
        }
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return profile.count_rows(Fleet.open(spark, data_dir).raw_tables())


def table_preview(
    spark: SparkSession, data_dir: str, table: str = INVENTORY.name, rows: int = 10
) -> DataFrame:
    """Return the first rows of a raw table in key order."""
    return profile.preview(Fleet.open(spark, data_dir).raw(get_table(table)), rows)


def pk_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated primary key values in each raw table."""
    return passes.count_duplicate_keys(Fleet.open(spark, data_dir).raw_tables())


def pool_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many distinct pools in usage and billing match the inventory."""
    return passes.compute_pool_match_rates(
        Fleet.open(spark, data_dir).raw_tables(USAGE, BILLING, INVENTORY)
    )


def row_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many usage and billing rows join to the inventory, before and after pool id normalization."""
    return passes.compute_row_match_rates(
        Fleet.open(spark, data_dir).raw_tables(USAGE, BILLING, INVENTORY)
    )
