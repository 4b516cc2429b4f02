"""Cleaning rules for hourly telemetry: drop exact duplicates and replace original records with their revisions.

Neither rule uses a window over the business key, which would skew a retry storm, or all null-key rows, into one
task. Deduplication uses an aggregation and revisions use a join, both of which Spark can split across tasks.
Rows with a unique business key are unaffected by either rule, so they are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.cleaning.convert import add_normalized_ids, normalized
from rackledger.operators.repeats import split_duplicate_reading_candidates
from rackledger.operators.reshape import Parts, union_by_name
from rackledger.schema import REVISION_SUFFIX, USAGE, ColumnKind
from rackledger.sources.workspace import materialize

# The grain of the usage table: timestamp and resource pool.
BUSINESS_KEY = ("timestamp_utc", "resource_pool_id_normalized")


def is_revision() -> Column:
    return F.coalesce(
        F.col("usage_record_id_normalized").endswith(REVISION_SUFFIX), F.lit(False)
    )


def has_business_key() -> Column:
    return (
        F.col("timestamp_utc").isNotNull()
        & F.col("resource_pool_id_normalized").isNotNull()
    )


def get_revised_keys(typed: DataFrame) -> DataFrame:
    """Return the business keys that have a revision, materialized so that Spark plans joins using their actual size."""
    return materialize(typed.filter(is_revision()).select(*BUSINESS_KEY).distinct())


def _mark_superseded(typed: DataFrame) -> DataFrame:
    # Use a left join: an anti join would be pushed below the key parsing, causing every key to be parsed twice.
    joined = typed.join(
        get_revised_keys(typed).withColumn("revised", F.lit(True)),
        list(BUSINESS_KEY),
        "left",
    )
    return joined.select(
        *typed.columns,
        (F.col("revised").isNotNull() & ~is_revision()).alias("superseded")
    )


def apply_revisions(typed: DataFrame) -> DataFrame:
    """Drop original records whose business key has a revision. Rows with an incomplete key are always kept."""
    return _mark_superseded(typed).filter(~F.col("superseded")).drop("superseded")


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    # Normalized ids are derived from the source ids, and are cheaper to recompute than to shuffle.
    non_key_ids = [
        column
        for column in USAGE.columns_of(ColumnKind.ID)
        if normalized(column) not in BUSINESS_KEY
    ]
    projected = df.drop(*map(normalized, non_key_ids))
    deduplicated = projected.groupBy(projected.columns).agg(
        F.count("*").alias("copies")
    )
    return add_normalized_ids(deduplicated, non_key_ids).select(*df.columns, "copies")


def drop_exact_duplicates(typed: DataFrame) -> DataFrame:
    """Deduplicate rows on all typed values. Ids that differ in their raw form are treated as distinct."""
    return _deduplicate_with_counts(typed).drop("copies")


def trace_rules(typed: DataFrame) -> Parts:
    """Return each distinct row annotated with its occurrence count (``copies``) and a ``superseded`` flag."""
    unique_rows, candidates = split_duplicate_reading_candidates(typed, *BUSINESS_KEY)
    defaults = {"superseded": F.lit(False), "copies": F.lit(1).cast("bigint")}
    return Parts(
        unique_rows.withColumns(defaults),
        _deduplicate_with_counts(_mark_superseded(candidates)),
    )


def clean_usage_parts(typed: DataFrame) -> Parts:
    """Return ``clean_usage`` in two parts: rows that bypass the rules, and the cleaned duplicate candidates."""
    unique_rows, candidates = split_duplicate_reading_candidates(typed, *BUSINESS_KEY)
    # The rules commute. This order needs only one shuffle, because deduplication reuses the join's partitioning.
    return Parts(unique_rows, drop_exact_duplicates(apply_revisions(candidates)))


def clean_usage(typed: DataFrame) -> DataFrame:
    """Apply revisions and drop exact duplicates from typed usage. Idempotent and independent of input order."""
    return union_by_name(clean_usage_parts(typed))
