"""Tests that token counts and IDs match the reference tokenizer's output on full texts."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rackledger.llm import pretokens
from rackledger.llm.pretokens import CachedEncoder
from rackledger.llm.queries import token_counts
from rackledger.llm.token_counts import count_tokens
from rackledger.llm.vocabularies import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ids_of,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import get_explain_plan, to_sorted_tuples

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = read_tokenizer()
ENCODER = CachedEncoder(TOKENIZER_JSON)
UNICODE_WHITESPACE = [
    chr(code) for code in (0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000)
]
FRAGMENTS = [
    *" \n\n\t\r\x0b\x1c\x00\x7f'',.!<|_@[1a",
    "  ",
    "s",
    "re",
    "ll",
    "The",
    "é",
    "漢",
    "<|endoftext|>",
]


def encode(encoder: CachedEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def text_batch_strategy(fragments: list[str]) -> st.SearchStrategy:
    return st.lists(
        st.lists(st.sampled_from(fragments)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )


@settings(max_examples=1500, deadline=None)
@given(text_batch_strategy(FRAGMENTS + UNICODE_WHITESPACE))
def test_pretokenization_preserves_token_ids(texts):
    assert encode(ENCODER, texts) == list(map(ids_of, texts))


def test_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHE_IDS", 8)
    monkeypatch.setattr(pretokens, "_CACHE_SLOT_BITS", 2)
    encoder = CachedEncoder(TOKENIZER_JSON)
    texts = ["the quick brown fox jumps over the lazy dog, twice over", "the fox"]

    assert [encode(encoder, [text])[0] for text in texts * 2] == list(
        map(ids_of, texts * 2)
    )


def test_token_counts_match_reference_without_shuffle(spark, data_dir):
    counts_df = token_counts(spark, data_dir)

    expected_counts = [
        (row["doc_id"], row["text"], len(ids_of(row["text"])))
        for row in read_parquet_rows(data_dir, "documents")
    ]
    assert to_sorted_tuples(counts_df) == sorted(
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in expected_counts
    )
    assert "Exchange" not in get_explain_plan(counts_df)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "a <|endoftext|> b")]

    counts_df = count_tokens(
        add_conflicting_columns(create_documents_df(spark, rows), "n_tokens", "seen"),
        sample_documents=3,
    )

    assert sorted(row.n_tokens for row in counts_df.collect()) == sorted(
        len(ids_of(text)) for _, text in rows
    )
    assert count_tokens(create_documents_df(spark, [])).collect() == []


@pytest.fixture(scope="module", params=["piece_bpe_32k.model", "word_bpe_49k.json"])
def other_tokenizer(request):
    """Return a tokenizer's path, its CachedEncoder and its library's reference function for encoding full texts."""
    path = str(TOKENIZER_DIR / request.param)
    encoder = CachedEncoder(read_tokenizer(path))
    if path.endswith(".model"):
        return path, encoder, SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return (
        path,
        encoder,
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=500, deadline=None)
@given(
    text_batch_strategy(
        [*FRAGMENTS, *UNICODE_WHITESPACE, "\N{LOWER ONE EIGHTH BLOCK}", "</s>"]
    )
)
def test_other_tokenizers_match_reference_ids(other_tokenizer, texts):
    _, encoder, reference_encode = other_tokenizer

    assert encode(encoder, texts) == list(map(reference_encode, texts))


def test_other_tokenizers_match_reference_counts_on_edge_case_texts(
    spark, other_tokenizer
):
    path, _, reference_encode = other_tokenizer

    counts_df = count_tokens(create_documents_df(spark, EDGE_CASE_TEXTS), path)

    assert to_sorted_tuples(counts_df, "doc_id", "n_tokens") == list(
        enumerate(len(reference_encode(text or "")) for text in EDGE_CASE_TEXTS)
    )


def test_sentencepiece_input_is_pretokenized_by_word():
    actual, _ = CachedEncoder(
        read_tokenizer(str(TOKENIZER_DIR / "piece_bpe_32k.model"))
    ).split([b"to be  or to be"])

    assert actual.texts() == [" to", " be", "  or", " to", " be"]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        read_tokenizer(str(TOKENIZER_DIR / "byte_bpe_50k.tiktoken"))
