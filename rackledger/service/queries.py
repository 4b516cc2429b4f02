"""Entry points for service level reports."""

from pyspark.sql import DataFrame, SparkSession

from rackledger.fleet import Fleet
from rackledger.service import compliance
from rackledger.service.rules import evaluate_sla, find_overlaps_and_gaps


def _load_evaluated_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = Fleet.open(spark, data_dir)
    return evaluate_sla(fleet.usage, fleet.pools, fleet.rules)


def sla_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a service has overlapping SLA rules or a gap in coverage."""
    return find_overlaps_and_gaps(Fleet.open(spark, data_dir).rules)


def usage_sla_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage row with the SLA rule in effect at its timestamp and its breach flags."""
    return _load_evaluated_usage(spark, data_dir).select(
        "usage_record_id",
        "timestamp_utc",
        "pool_id",
        "matching_rules",
        "sla_id",
        "priority_tier",
        "latency_breach",
        "queue_breach",
    )


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly breach counts and availability for each SLA rule."""
    return compliance.monthly_compliance(_load_evaluated_usage(spark, data_dir))


def sla_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each pool's consecutive breach hours into episodes to distinguish sustained from transient breaches."""
    fleet = Fleet.open(spark, data_dir)
    return compliance.find_breach_episodes(
        evaluate_sla(fleet.usage_with_repeats, fleet.pools, fleet.rules)
    )


def spare_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hours with spare capacity below the SLA minimum, per pool and month."""
    return compliance.spare_capacity(_load_evaluated_usage(spark, data_dir))


def critical_service_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether P0 services depend on a single region or a single source of on-demand capacity."""
    return compliance.critical_concentration(_load_evaluated_usage(spark, data_dir))
