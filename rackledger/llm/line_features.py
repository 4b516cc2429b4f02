"""Extract language-independent line features: character classes, word statistics and repetition."""

import string
from typing import NamedTuple

import numpy as np

from rackledger.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from rackledger.llm.texts import hash_spans, split_words

(
    _OTHER,
    _LOWER,
    _UPPER,
    _DIGIT,
    _BLANK,
    _STOP,
    _EXCLAMATION,
    _PUNCTUATION,
    _WIDE,
    _CONTINUATION,
) = range(10)
_NUM_CHAR_CLASSES = 10
_CHAR_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _BLANK: string.whitespace.encode(),
    _STOP: b".",
    _EXCLAMATION: b"!?",
    _PUNCTUATION: b",;:'\"()-",
    _WIDE: range(0xC0, 0x100),
    _CONTINUATION: range(0x80, 0xC0),
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, members in _CHAR_CLASS_MEMBERS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

FEATURE_COUNT = 18


class LineFeatures(NamedTuple):
    """Per-line features for a batch of texts. Lengths are in code points and include the newline, so are never 0."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def _count_occurrences(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each hash within its row."""
    _, ranks = distinct(hashes + row_indices.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.bincount(ranks)[ranks]


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    buffer = b"\n".join(texts) + b"\n"
    lines = buffer.split(b"\n")[:-1]
    offsets = counts_to_offsets([text.count(b"\n") + 1 for text in texts])
    byte_lengths = np.fromiter(map(len, lines), np.int64) + 1
    byte_offsets = counts_to_offsets(byte_lengths)

    char_classes = np.frombuffer(buffer.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bin_indices = (
        np.repeat(np.arange(len(lines)) * _NUM_CHAR_CLASSES, byte_lengths)
        + char_classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(lines) * _NUM_CHAR_CLASSES
    ).reshape(-1, _NUM_CHAR_CLASSES)[:, :_CONTINUATION]
    char_lengths = class_counts.sum(axis=1)

    words = split_words(lines)
    word_counts = np.diff(words.offsets)
    word_line_indices = offsets_to_row_indices(words.offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets) / np.maximum(word_counts, 1)

    feature_columns = [
        *np.sqrt(class_counts.T / char_lengths),
        np.log(char_lengths),
        word_counts == 0,
        np.log1p(average_over_words(words.lengths)),
        average_over_words(words.lengths <= _SHORT_WORD_BYTES),
        average_over_words(1 - 1 / _count_occurrences(words.hashes, word_line_indices)),
        average_over_words(~run_start_mask(words.hashes, word_line_indices)),
        1
        - 1
        / _count_occurrences(
            hash_spans(buffer, byte_offsets[:-1], byte_lengths),
            offsets_to_row_indices(offsets),
        ),
        char_classes[byte_offsets[:-1]] == _UPPER,
        (char_classes[byte_offsets[1:] - 2] == _STOP) & (byte_lengths > 1),
    ]
    return LineFeatures(
        np.stack(feature_columns, axis=1, dtype=np.float32), char_lengths, offsets
    )
