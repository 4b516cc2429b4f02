"""Entry points for reports on business events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rackledger.events import anomalies, impact, search
from rackledger.fleet import Fleet

# The last term means "cooling", which the data centre teams write in Chinese or Japanese.
OPERATIONS_TERMS = ("rollback", "failover", "capacity", "冷却")


def event_impact(spark: SparkSession, data_dir: str, margin_days: int = 7) -> DataFrame:
    """Compute load and service metrics in each event's scope before, during and after the event."""
    fleet = Fleet.open(spark, data_dir)
    return impact.compute_event_phase_metrics(
        fleet.usage, fleet.pools, fleet.events, margin_days
    )


def event_cost_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger cost within each event's scope and period."""
    fleet = Fleet.open(spark, data_dir)
    return impact.compute_cost_during_events(fleet.ledger, fleet.pools, fleet.events)


def event_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = OPERATIONS_TERMS
) -> DataFrame:
    """Return the events whose description contains any of the search terms."""
    return search.find_terms(Fleet.open(spark, data_dir).events, terms)


def usage_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Detect hourly utilization anomalies against each pool's recent baseline, and count events open at the time."""
    fleet = Fleet.open(spark, data_dir)
    return anomalies.detect_hourly_anomalies(
        fleet.usage_with_repeats, fleet.pools, fleet.events, threshold
    )
