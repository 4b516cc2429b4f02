"""Tokenizer loading, and the boundaries at which each tokenizer type can split text without changing token ids."""

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rackledger.llm.texts import is_whitespace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# SentencePiece's whitespace marker.
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary(NamedTuple):
    """``cuts`` flags the byte offsets where text can be split, and ``encode`` returns the token ids of each span.

    ``prefix`` is prepended to non-empty text. A split must not fall inside a special token listed in ``specials``.
    """

    encode: Callable[[list[str]], list[list[int]]]
    cuts: Callable[[np.ndarray], np.ndarray]
    specials: Sequence[bytes] = ()
    prefix: bytes = b""


def read_tokenizer(path: str | None = None) -> str | bytes:
    """Read a tokenizer definition: text for a ``tokenizers`` .json file, bytes for a SentencePiece .model file.

    Defaults to the 50k byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    if path.suffix == ".model":
        return path.read_bytes()
    if path.suffix != ".json":
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return json.dumps(
        json.loads(path.read_text(encoding="utf-8"))
        | {"truncation": None, "padding": None}
    )


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data) + 1, bool)


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag offsets where the standard regex always ends a pre-token and splitting affects neither side.

    Not every boundary can be detected from raw bytes, so a span may contain several pre-tokens.
    """
    is_space = is_whitespace(data)
    is_non_space = data > 0x20
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_non_space &= data != lead_byte
    is_visible_ascii = is_non_space & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26

    boundaries = _no_boundaries(data)
    is_last_space = is_space[:-1] & is_non_space[1:]
    boundaries[:-2] = is_last_space
    boundaries[1:-1] |= is_last_space & (data[:-1] != 0x20)
    boundaries[1:-1] |= is_visible_ascii[:-1] & is_space[1:]
    boundaries[1:-1] |= is_letter[:-1] & is_visible_ascii[1:] & ~is_letter[1:]
    return boundaries


def _space_boundaries(data: np.ndarray) -> np.ndarray:
    boundaries = _no_boundaries(data)
    boundaries[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F) & (data[1:] == 0x20)
    return boundaries


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_standard_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in definition["added_tokens"]
    )
    return uses_standard_regex and not (
        pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or is_context_sensitive
    )


def _from_json(definition: str) -> Vocabulary:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)

    def encode(spans: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(spans, add_special_tokens=False)
        ]

    special_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return Vocabulary(
        encode,
        (
            _byte_level_boundaries
            if _is_plain_byte_level(json.loads(definition))
            else _no_boundaries
        ),
        special_tokens,
    )


def _merges_within_words(model: SentencePieceProcessor) -> bool:
    """Return whether the model is BPE (scores are ranks), adds a dummy prefix, and has no multi-word pieces."""
    ids = list(range(len(model)))
    return (
        all(score.is_integer() for score in model.get_score(ids))
        and "".join(model.encode("a", out_type=str)) == f"{_WORD_START}a"
        and not any(
            _WORD_START in piece.lstrip(_WORD_START) for piece in model.id_to_piece(ids)
        )
    )


def _from_sentencepiece(definition: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=definition)

    def encode(spans: list[str]) -> list[list[int]]:
        # Strip each span's leading space, because the model prepends its own.
        return model.encode([span[1:] for span in spans], num_threads=1)

    return Vocabulary(
        encode,
        _space_boundaries if _merges_within_words(model) else _no_boundaries,
        prefix=b" ",
    )


def load_vocabulary(definition: str | bytes) -> Vocabulary:
    """Load a definition from ``read_tokenizer``. Without known safe boundaries, each text is a single pre-token."""
    return (
        _from_sentencepiece(definition)
        if isinstance(definition, bytes)
        else _from_json(definition)
    )
