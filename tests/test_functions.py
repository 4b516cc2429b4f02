"""Tests for parsing strings as IDs, numbers, dates, timestamps and booleans. The malformed inputs are synthetic."""

import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rackledger.functions import parsing
from rackledger.functions.text import (
    WHITE_SPACE,
    audit_id,
    hash_row,
    is_blank,
    normalize_id,
)
from rackledger.session import temporary_settings
from tests.support import to_sorted_tuples
from tests.tables import create_string_table


def parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame(
        create_string_table([{"text": text} for text in texts], ["text"])
    )
    return dict(to_sorted_tuples(df.select("text", parser("text").alias("value"))))


def make_unparseable_cases(*texts) -> dict:
    return dict.fromkeys([None, "", " ", *texts])


CASES = {
    parsing.to_number: {
        "8": 8.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e-2": 0.01,
    }
    | make_unparseable_cases("NaN", "inf", "1e999", "9" * 400)
    | make_unparseable_cases(
        "12d", "3f", "1_000", "1,5", "0x1p3", ".", "1.2.3", "1\n", "\t1", "１"
    ),
    parsing.to_integer: {
        "8": 8,
        "8.0": 8,
        " -3 ": -3,
        "1e3": 1000,
        "9" * 15: 10**15 - 1,
        "007": 7,
    }
    | make_unparseable_cases("8.5", "1e15", "-1e15", "1e999", "8 cards", "NaN"),
    parsing.to_day: {
        "2024-02-29": date(2024, 2, 29),
        " 2023-01-31 ": date(2023, 1, 31),
        "9999-12-31": date.max,
    }
    | make_unparseable_cases(
        "2023-02-29",
        "2023-05",
        "2023-5-1",
        "2023-05-01T00:00:00",
        "0000-01-01",
        "2023-05-01\n",
    ),
    parsing.to_month: {"2023-12": date(2023, 12, 1)}
    | make_unparseable_cases("2023-13", "2023-00", " 2023-01", "2023-1", "2023-01-01"),
    parsing.to_instant: {
        "2023-03-01T05:00:00Z": datetime(2023, 3, 1, 5),
        " 2023-03-01 05:00:00 ": datetime(2023, 3, 1, 5),
        "2023-03-01T05:00:00+09:00": datetime(2023, 2, 28, 20),
        "2023-03-01T23:59:59.000001-00:30": datetime(2023, 3, 2, 0, 29, 59, 1),
    }
    | make_unparseable_cases(
        "2023-03-01",
        "2023-03-01T05:00Z",
        "2023-03-01T24:00:00Z",
        "2023-03-01T23:59:60Z",
        "2023-02-30T00:00:00Z",
        "2023-03-01T05:00:00.1234567Z",
        "2023-03-01T05:00:00 UTC",
        "17/08/2023 09:00",
    ),
    parsing.to_boolean: {"true": True, "\tFALSE\u3000": False}
    | make_unparseable_cases("1", "yes", "t"),
    normalize_id: {
        " pool_01 ": "POOL-01",
        "\u00a0team-i\t": "TEAM-I",
        "a b\u3000": "A B",
        "é_1": "É-1",
    }
    | make_unparseable_cases("\t\u3000"),
    audit_id: {" pool_01 ": "POOL-01", "pool-01\t": "POOL-01\t"}
    | make_unparseable_cases(),
    is_blank: {None: True, "": True, "  ": True, "\t": False, "None": False},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parses_only_well_formed_input(spark, reader, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_texts(spark, reader, CASES[reader]) == CASES[reader]


def text_batch_strategy(alphabet: str):
    return st.lists(st.text(alphabet, max_size=6), min_size=200, max_size=400)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(text_batch_strategy("0123456789" * 2 + "+-.eE dfx_"))
def test_to_number_follows_decimal_grammar(spark, texts):
    def parse_reference(text: str) -> float | None:
        well_formed = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if well_formed and math.isfinite(float(text)) else None

    assert parse_texts(spark, parsing.to_number, texts) == {
        text: parse_reference(text) for text in texts
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(text_batch_strategy("aiZß9_-" + WHITE_SPACE))
def test_normalize_id_is_idempotent(spark, texts):
    normalized = parse_texts(spark, normalize_id, texts)

    assert normalized == {
        text: text.strip(WHITE_SPACE).upper().replace("_", "-") or None
        for text in texts
    }
    assert all(
        text == renormalized
        for text, renormalized in parse_texts(
            spark, normalize_id, normalized.values()
        ).items()
    )


def test_row_hash_depends_on_null_position(spark):
    value = F.lit("a")
    null = F.lit(None).cast("string")

    assert (
        spark.range(1).select(hash_row(value, null) != hash_row(null, value)).first()[0]
    )
