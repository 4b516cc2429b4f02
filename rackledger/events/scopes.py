"""Match facts to event scopes using only equi-joins.

An event's team, product and region may each be a wildcard, so testing a fact against every event would require a
cross join. However, a fact matches at most eight scopes, one per wildcard combination. Facts are aggregated into
those scopes and each event joins on its single scope, so even a company-wide event joins only to aggregates.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.functions.dates import ONE_MICROSECOND
from rackledger.functions.numeric import total
from rackledger.functions.text import is_blank
from rackledger.operators.reshape import explode_rows, union_by_name
from rackledger.operators.running import with_running_counts

# Dimensions used to match facts to events. In an event's scope, null is a wildcard.
SCOPE_COLUMNS = ["team_id", "product_id", "region"]


def get_scoped_events(events: DataFrame) -> DataFrame:
    """Return events with ``scope``, ``start`` and ``end``, dropping those whose start is null or after their end."""
    start = F.col("start_timestamp_utc")
    end = F.col("end_timestamp_utc")
    scope = F.struct(
        "team_id",
        "product_id",
        F.when(~is_blank("region"), F.col("region")).alias("region"),
    )
    return events.filter(start <= F.coalesce(end, start)).select(
        "event_id",
        "event_type",
        "open_ended",
        scope.alias("scope"),
        start.alias("start"),
        end.alias("end"),
    )


def explode_scopes(facts: DataFrame) -> DataFrame:
    """Explode each row into one row per matching ``scope``. Aggregate the facts first to limit fan-out."""
    dimension_options = [
        (F.col(column), F.lit(None).cast("string").alias(column))
        for column in SCOPE_COLUMNS
    ]
    scopes = F.array_distinct(
        F.array(
            *(F.struct(*combination) for combination in product(*dimension_options))
        )
    )
    return facts.withColumn("scope", F.explode(scopes))


def with_open_events(
    facts: DataFrame, timestamp_column: str, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``open_events``: the number of in-scope events open at each fact's timestamp, with inclusive bounds.

    ``events`` must come from ``get_scoped_events``, and ``keys`` must uniquely identify a fact. A running count of
    starts and ends per scope avoids joining facts directly to events.
    """
    scoped_facts = explode_scopes(facts)
    deltas = explode_rows(
        [
            {timestamp_column: F.col("start"), "opened": 1},
            {timestamp_column: F.col("end") + ONE_MICROSECOND, "opened": -1},
        ]
    )
    timeline = (
        union_by_name(
            [
                events.select("scope", deltas),
                scoped_facts.select("scope", timestamp_column),
            ]
        )
        .dropna(subset=timestamp_column)
        .groupBy("scope", timestamp_column)
        .agg(total("opened").alias("opened"))
    )
    open_counts = (
        scoped_facts.join(
            with_running_counts(timeline, ["scope"], [timestamp_column], ["opened"]),
            ["scope", timestamp_column],
        )
        .groupBy(*keys)
        .agg(F.sum(F.col("opened_before") + F.col("opened")).alias("open_events"))
    )
    return facts.join(open_counts, list(keys), "left").fillna(0, "open_events")
