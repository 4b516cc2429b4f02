"""Tests that subtracting fingerprints recovers exactly the paragraphs that differ between two texts."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rackledger.llm.bloom_tables import Keys, Tables
from rackledger.llm.fingerprints import (
    changes,
    compare_versions,
    fingerprint,
    compute_paragraph_keys,
    split_paragraphs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

PARAGRAPHS = st.lists(st.text("abé ", max_size=4), min_size=1, max_size=60)


def to_key_set(keys: Keys, sign: int = 1) -> set[tuple]:
    return set(zip(*keys.take(keys.sign == sign)[:3]))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(PARAGRAPHS, PARAGRAPHS), min_size=1, max_size=5))
def test_peeling_recovers_symmetric_difference_of_each_pair(pairs):
    old, new = (
        compute_paragraph_keys(["\n".join(lines).encode() for lines in side])
        for side in zip(*pairs)
    )

    diff = Tables.smallest_for(old).minus(Tables.smallest_for(new))

    assert (to_key_set(diff), to_key_set(diff, -1)) == (
        to_key_set(old) - to_key_set(new),
        to_key_set(new) - to_key_set(old),
    )
    unmatched_counts = [
        (Counter(a) - Counter(b)).total() + (Counter(b) - Counter(a)).total()
        for a, b in pairs
    ]
    assert len(diff.table) == sum(unmatched_counts)


@pytest.mark.parametrize(
    ("changed", "widths"), [(1, range(2, 9)), (300, range(256, 1025))]
)
def test_table_width_scales_with_edit_size_not_text_length(
    monkeypatch, changed, widths
):
    attempted_widths = []
    original_at_width = Tables.at_width
    monkeypatch.setattr(
        Tables,
        "at_width",
        lambda tables, width: attempted_widths.append(width)
        or original_at_width(tables, width),
    )
    texts = [
        b"\n".join(b"%d" % line for line in range(start, start + 5000))
        for start in (0, changed)
    ]
    old, new = (Tables.smallest_for(compute_paragraph_keys([text])) for text in texts)

    assert Counter(old.minus(new).sign) == {1: changed, -1: changed}
    assert attempted_widths[0] == 2 and attempted_widths[-1] in widths


def test_compares_snapshots_by_fingerprint(spark):
    unchanged_docs = list(enumerate(EDGE_CASE_TEXTS))
    old_df = create_documents_df(
        spark,
        [
            *unchanged_docs,
            *[(20, "kept\ngone")] * 2,
            (21, None),
            (22, "only old"),
            (None, "a"),
        ],
    )
    new_df = create_documents_df(
        spark, [*unchanged_docs, (20, "kept\nnew café"), (21, ""), (None, "a")]
    )

    actual = to_sorted_tuples(
        compare_versions(add_conflicting_columns(old_df, "old", "changes"), new_df)
    )

    digests = split_paragraphs("text")["digest"]
    removed, added = (
        df.filter("doc_id = 20").select(digests).first()[0][1:]
        for df in (old_df, new_df)
    )
    assert actual == [
        *((doc_id, 1, [], []) for doc_id, _ in unchanged_docs),
        (20, 5 / 20, removed, added),
        (21, 1, [], []),
    ]
    assert compare_versions(create_documents_df(spark, []), new_df).collect() == []


@pytest.mark.parametrize("space", [" ", "漢"])
def test_locates_edit_in_text_without_line_breaks(spark, space):
    text = generate_random_text(random.Random(0), 5000).replace(" ", space)
    revised = f"{text[:9000]}INSERTED{text[9000:]}"
    old_df, new_df = (
        create_documents_df(spark, [version]) for version in (text, revised)
    )

    diff = compare_versions(old_df, new_df).first()
    chunks = new_df.select(split_paragraphs("text")).first()[0]

    assert 0.95 < diff.likeness < 1
    assert "".join(chunk.text for chunk in chunks) == revised
    assert "INSERTED" in "".join(
        chunk.text for chunk in chunks if chunk.digest in diff.added
    )


def test_chunking_is_batch_independent_and_respects_min_length():
    rng = random.Random(1)
    texts = [
        b"w" * 9000,
        b"again " * 2000,
        *(generate_random_text(rng, rng.randint(30, 400)).encode() for _ in range(300)),
    ]

    batch_keys = compute_paragraph_keys(texts)

    assert batch_keys.length.min() >= 128
    for index, text in enumerate(texts):
        assert (
            batch_keys.digest[batch_keys.table == index].tolist()
            == compute_paragraph_keys([text]).digest.tolist()
        )


def test_null_fingerprint_returns_null_and_corrupt_fingerprint_raises(spark):
    diff_against_raw_text = changes(fingerprint("text"), "text")

    assert (
        create_documents_df(spark, [None]).select(diff_against_raw_text).first()[0]
        is None
    )
    with pytest.raises(PythonException, match="damaged"):
        create_documents_df(spark, ["no fingerprint"]).select(
            diff_against_raw_text
        ).collect()
