"""Look up the SLA rule in effect for each usage row.

A scope's rule versions may overlap or leave gaps. They are first flattened into non-overlapping date intervals,
so the range join to usage finds at most one match per row and needs no ranking afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.functions.numeric import zero_if_null
from rackledger.operators.joins import prepare_skew_join_lookup
from rackledger.operators.reshape import explode_rows
from rackledger.operators.spans import merge_spans

SCOPE_KEYS = ["team_id", "product_id", "workload_type", "region"]
# sla_id comes first so that rule structs are ordered by it.
SLA_TERM_COLUMNS = [
    "sla_id",
    "priority_tier",
    "availability_target_pct",
    "p95_latency_target_ms",
    "max_queue_time_seconds",
    "min_spare_capacity_pct",
    "interruptible_allowed",
    "business_owner",
]
# Maps each SLA metric to its (usage column, rule threshold column).
SLA_LIMITS = {
    "latency": ("p95_latency_ms", "p95_latency_target_ms"),
    "queue": ("queue_time_seconds", "max_queue_time_seconds"),
}

# Sentinel epoch day, later than any date, for open-ended rules.
_OPEN_END_DAY = 10_000_000


def _flatten_same_day_versions(rules: DataFrame) -> DataFrame:
    """Flatten versions with the same ``took_effect`` day into non-overlapping intervals, split at each end date."""
    end_desc_window = Window.partitionBy(*SCOPE_KEYS, "took_effect").orderBy(
        F.desc("until")
    )
    return (
        rules.withColumn("took_effect", F.unix_date("effective_from"))
        .withColumn(
            "until", F.coalesce(F.unix_date("effective_to") + 1, F.lit(_OPEN_END_DAY))
        )
        .filter(F.col("took_effect") < F.col("until"))
        .dropna(subset=SCOPE_KEYS)
        .groupBy(*SCOPE_KEYS, "took_effect", "until")
        .agg(
            F.count("*").alias("rules"),
            F.min(F.struct(*SLA_TERM_COLUMNS)).alias("rule"),
        )
        .withColumns(
            {
                "since": F.coalesce(
                    F.lead("until").over(end_desc_window), "took_effect"
                ),
                "rules": F.sum("rules").over(end_desc_window),
                "rule": F.min("rule").over(end_desc_window),
            }
        )
    )


def build_rule_timeline(rules: DataFrame) -> DataFrame:
    """Return ``matching_rules`` and the effective ``rule`` per scope and epoch-day interval [``since``, ``until``).

    The version with the latest start date takes precedence, with ties broken by the lowest id. An interval has at
    most one candidate per start date, so the work per scope is bounded by the date range, regardless of rule count.
    """
    since = F.col("since")
    until = F.col("until")
    boundaries = F.col("changes")
    starts, ends = (
        F.collect_set(day).over(Window.partitionBy(*SCOPE_KEYS))
        for day in (since, until)
    )
    interval_indexes = F.sequence(
        F.array_position(boundaries, since), F.array_position(boundaries, until) - 1
    )
    interval_index = F.col("stretch").cast("int")
    return (
        _flatten_same_day_versions(rules)
        .withColumn("changes", F.sort_array(F.array_union(starts, ends)))
        .withColumn("stretch", F.explode(interval_indexes))
        .withColumns(
            {
                "since": boundaries[interval_index - 1],
                "until": boundaries[interval_index],
            }
        )
        .groupBy(*SCOPE_KEYS, since, until)
        .agg(
            F.sum("rules").alias("matching_rules"),
            F.max_by("rule", "took_effect").alias("rule"),
        )
    )


def find_overlaps_and_gaps(rules: DataFrame) -> DataFrame:
    """Return the date ranges in which a scope has overlapping rules or a gap between rules."""
    since, until = F.col("since"), F.col("until")
    issues = explode_rows(
        [
            {
                "kind": F.when(F.col("matching_rules") > 1, "overlap"),
                "since": since,
                "until": until,
            },
            {
                "kind": F.when(F.col("resumes") > until, "gap"),
                "since": until,
                "until": F.col("resumes"),
            },
        ]
    )
    intervals = (
        build_rule_timeline(rules)
        .withColumn(
            "resumes",
            F.lead(since).over(Window.partitionBy(*SCOPE_KEYS).orderBy(since)),
        )
        .select(*SCOPE_KEYS, issues)
        .dropna(subset="kind")
    )
    return merge_spans(intervals, [*SCOPE_KEYS, "kind"], "since", "until", 0).select(
        *SCOPE_KEYS,
        "kind",
        F.date_from_unix_date(since).alias("first_day"),
        F.when(until < _OPEN_END_DAY, F.date_from_unix_date(until - 1)).alias(
            "last_day"
        ),
    )


def with_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matching_rules`` and the effective rule's ``SLA_TERM_COLUMNS``, joining on ``SCOPE_KEYS`` and ``day``."""
    timeline = prepare_skew_join_lookup(build_rule_timeline(rules), "team_id")
    timeline = timeline.withColumnsRenamed(
        {column: f"rule_{column}" for column in SCOPE_KEYS}
    )
    scope_conditions = [
        F.col(column) == F.col(f"rule_{column}") for column in SCOPE_KEYS
    ]
    day = F.unix_date("day")
    joined = df.join(
        timeline,
        [*scope_conditions, day >= F.col("since"), day < F.col("until")],
        "left",
    )
    return joined.select(
        *df.columns, zero_if_null("matching_rules").alias("matching_rules"), "rule.*"
    )


def evaluate_sla(usage: DataFrame, pools: DataFrame, rules: DataFrame) -> DataFrame:
    """Enrich usage rows with pool attributes, the effective rule and a breach flag for each metric in ``SLA_LIMITS``.

    Team, product and workload come from the usage row. A flag is null if the metric or its threshold is missing.
    """
    enriched = usage.join(
        pools.drop("team_id", "product_id", "workload_type"), "pool_id", "left"
    )
    flags = {
        f"{metric}_breach": F.col(value) > F.col(limit)
        for metric, (value, limit) in SLA_LIMITS.items()
    }
    return with_rule(enriched, rules).withColumns(flags)
