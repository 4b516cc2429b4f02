"""Cached tokenization. A text's token ids concatenate those of its pre-tokens, so workers cache ids per pre-token."""

import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np

from rackledger.llm.arrays import distinct, counts_to_offsets, concat_ranges
from rackledger.llm.texts import hash_spans
from rackledger.llm.vocabularies import load_vocabulary

_CACHE_SLOT_BITS = 22
_CACHE_IDS = 1 << 23
_ENCODE_BATCH_SIZE = 512


class PreTokens(NamedTuple):
    """Spans of a buffer that can be encoded independently."""

    buffer: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> "PreTokens":
        return PreTokens(
            self.buffer,
            self.starts[indices],
            self.lengths[indices],
            self.hashes[indices],
        )

    def texts(self) -> list[str]:
        spans = zip(self.starts.tolist(), self.lengths.tolist())
        return [
            self.buffer[start : start + size].decode(errors="replace")
            for start, size in spans
        ]


class CachedEncoder:
    """A tokenizer with a fixed-size, direct-mapped cache keyed by pre-token hash."""

    def __init__(self, definition: str | bytes):
        self._vocabulary = load_vocabulary(definition)
        self._slots = np.zeros(
            1 << _CACHE_SLOT_BITS,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._ids = np.zeros(_CACHE_IDS, "<u4")
        self._used = 0

    def split(self, texts: list[bytes]) -> tuple[PreTokens, np.ndarray]:
        """Split texts into pre-tokens and return them with per-text offsets."""
        texts = [text and self._vocabulary.prefix + text for text in texts]
        buffer = b"".join(texts)
        split_mask = self._vocabulary.cuts(np.frombuffer(buffer, np.uint8))
        # Whitespace is split differently at the end of a text, and a special token also acts as a text boundary.
        for special_token in self._vocabulary.specials:
            for match in re.finditer(re.escape(special_token), buffer):
                split_mask[max(match.start() - 1, 0) : match.end()] = False
        text_offsets = counts_to_offsets([len(text) for text in texts])
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True

        boundaries = np.flatnonzero(split_mask)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        return PreTokens(
            buffer, starts, lengths, hash_spans(buffer, starts, lengths)
        ), np.searchsorted(boundaries, text_offsets)

    def count(self, pretokens: PreTokens) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._entries(pretokens)["count"]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        pretokens, offsets = self.split(texts)
        entries = self._entries(pretokens)
        return (
            self._ids[concat_ranges(entries["start"], entries["count"])],
            counts_to_offsets(entries["count"])[offsets],
        )

    def _entries(self, pretokens: PreTokens) -> np.ndarray:
        if self._used >= _CACHE_IDS:
            self._slots.fill(0)
            self._used = 0
        slots = (pretokens.hashes >> (64 - _CACHE_SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != pretokens.hashes)
        unique_idx, inverse_idx = distinct(pretokens.hashes[misses])
        new_entries = self._add(pretokens.take(misses[unique_idx]))
        self._slots[slots[misses[unique_idx]]] = new_entries
        entries[misses] = new_entries[inverse_idx]
        return entries

    def _add(self, pretokens: PreTokens) -> np.ndarray:
        texts, encoded = pretokens.texts(), []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            encoded += self._vocabulary.encode(
                texts[start : start + _ENCODE_BATCH_SIZE]
            )
        offsets = self._used + counts_to_offsets([len(ids) for ids in encoded])
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._used = int(offsets[-1])

        entries = np.empty(len(texts), self._slots.dtype)
        entries["hash"], entries["start"], entries["count"] = (
            pretokens.hashes,
            offsets[:-1],
            np.diff(offsets),
        )
        return entries


@lru_cache(maxsize=1)
def worker_encoder(definition: str | bytes) -> CachedEncoder:
    """Return the per-process encoder. Spark reuses its Python workers, so the cache stays warm across tasks."""
    return CachedEncoder(definition)
