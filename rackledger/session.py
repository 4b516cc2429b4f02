"""Spark session settings that the library relies on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults, applied only if not already set on the session.
_TUNING_CONF = {
    # Split skewed join partitions even if the next stage could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join for lookups too large to broadcast, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # String columns compress well and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # This much Parquet is over a million usage rows, about as many as a task can group or sort without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Unlike the legacy INT96, this type has statistics that allow predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JVM case mappings are sufficient for upper-casing ids and avoid loading ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Only for sessions the library creates. These must be set at startup, or could slow down a caller's other queries.
_STARTUP_CONF = {
    # Inferred filters on parsed columns are pushed below the projection, which evaluates the parsing twice.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.ui.enabled": "false",
    # Queries share generated parsing code, which the default 100-entry cache would evict between queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings for the actions run inside the block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    overrides = {
        key: value for key, value in settings.items() if value != previous[key]
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def configure(spark: SparkSession) -> SparkSession:
    """Apply the tuning defaults. The time zone is always set because hour, day and month boundaries are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    set_defaults(spark, _TUNING_CONF)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rackledger").config(
        map=_STARTUP_CONF | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
