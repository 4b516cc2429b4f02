"""Vectorized word splitting and hashing. Texts are UTF-8 bytes, and null texts are treated as empty."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rackledger.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_offsets

# Intermediate arrays use about 30 times as much memory as the input text.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def as_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) for consecutive chunks of about ``chunk_bytes``, without splitting any text."""
    values, start, size = as_bytes(texts), 0, 0
    for end, text in enumerate(values, 1):
        size += len(text)
        if size >= chunk_bytes or end == len(values):
            yield slice(start, end), values[start:end]
            start, size = end, 0


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def hash_spans(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. Hashing of short spans is vectorized, eight bytes at a time."""
    uint64_view = np.ndarray(len(buffer) + 1, "<u8", buffer + bytes(8), strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = np.array(
        [xxh3_64_intdigest(buffer[start : start + size]) for start, size in spans],
        np.uint64,
    )
    return hashes


def split_words(texts: list[bytes]) -> Words:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the resulting words."""
    buffer = b"\n".join(texts).lower()
    boundaries = np.flatnonzero(
        np.diff(
            is_whitespace(np.frombuffer(buffer, np.uint8)), prepend=True, append=True
        )
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        starts, counts_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(hash_spans(buffer, starts, lengths), lengths, offsets)
