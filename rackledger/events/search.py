"""Literal search in event descriptions."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.operators.reshape import explode_rows


def _build_term_match_columns(term: str) -> dict:
    # Without the Unicode flag, Java ignores the case of ASCII letters only.
    segments = F.split("event_description", f"(?i){re.escape(term)}")
    return {
        "term": term,
        "occurrences": F.size(segments) - 1,
        "first_position": F.length(F.get(segments, 0)) + 1,
    }


def find_terms(events: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return one row per event and term found in its description, with the match count and first match position."""
    distinct_terms = list(dict.fromkeys(terms))
    if not distinct_terms or "" in distinct_terms:
        raise ValueError("give at least one search term, and no empty one")
    return (
        events.select(
            "event_id",
            "event_type",
            explode_rows(map(_build_term_match_columns, distinct_terms)),
        )
        .filter(F.col("occurrences") > 0)
        .select("event_id", "term", "event_type", "occurrences", "first_position")
    )
