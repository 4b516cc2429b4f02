"""On-disk format of an n-gram model: shards of sorted hashes that workers memory-map and query by binary search."""

from dataclasses import dataclass, field

import numpy as np

from rackledger.llm.arrays import (
    GOLDEN_RATIO_64,
    assign_buckets,
    distinct,
    lookup_sorted,
    mix64,
    offsets_to_row_indices,
    iter_runs,
)
from rackledger.llm.shards import map_shard
from rackledger.llm.texts import split_words

UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2
# Statistics per context: the sum of its n-gram counts, and the number of n-grams with a count of 1, 2 and 3+.
NUM_CONTEXT_STATS = 4

_END_HASH = GOLDEN_RATIO_64


def hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by an end token, along with the offsets of the texts."""
    words = split_words(texts)
    return np.insert(
        words.hashes, words.offsets[1:], _END_HASH
    ), words.offsets + np.arange(len(texts) + 1)


def build_ngrams(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Build one n-gram column per token: the preceding ids, left-padded with ``START_ID``, then its own id."""
    position = np.arange(len(ids)) - offsets[offsets_to_row_indices(offsets)]
    return np.stack(
        [
            np.where(position >= lag, np.roll(ids, lag), START_ID)
            for lag in reversed(range(order))
        ]
    )


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    hashes = np.full(matrix.shape[1], GOLDEN_RATIO_64)
    for row in matrix:
        hashes = mix64(hashes + row.astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class HashTable:
    """Rows of ``width`` integers keyed by 64-bit hash and range-partitioned into shards. Empty shards are None."""

    folder: str
    shards: list[str | None]
    width: int

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each hash, returning zeros for missing hashes."""
        unique_idx, inverse = distinct(hashes)
        unique_hashes = hashes[unique_idx]
        rows = np.zeros((len(unique_hashes), self.width), np.int64)
        for shard_id, run in iter_runs(assign_buckets(unique_hashes, len(self.shards))):
            if file_name := self.shards[shard_id]:
                shard = map_shard(self.folder, file_name)
                rows[run] = lookup_sorted(
                    shard["hashes"],
                    shard["rows"].reshape(-1, self.width),
                    unique_hashes[run],
                )
        return rows.take(inverse, axis=0)


@dataclass(frozen=True)
class NgramLayout:
    """The key format and sharding scheme for the n-grams of one order.

    A key holds the context hash in its high bits and the last word's id in its low ``word_bits``. N-grams that share a
    context are therefore adjacent, and one search finds either the n-gram or a neighbour with the same context stats.
    Only a context made up entirely of frequent words (ids below ``frequent_below``) can outgrow a shard. Such contexts
    are salted with the last word's id to spread them across all shards.
    """

    shards: int
    word_bits: int
    frequent_below: int

    def place(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's shard id, key and context hash, and whether its context is salted."""
        context_hashes = hash_columns(ngrams[:-1])
        word_ids = ngrams[-1].astype(np.uint64)
        is_salted = (ngrams[:-1] < self.frequent_below).all(axis=0)
        prefix = mix64(context_hashes + word_ids * is_salted)
        return (
            assign_buckets(prefix * GOLDEN_RATIO_64, self.shards),
            prefix << self.word_bits | word_ids,
            context_hashes,
            is_salted,
        )


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order, stored as sorted keys with dictionary-encoded counts and context statistics."""

    folder: str
    layout: NgramLayout
    shards: list[str | None] = field(repr=False)
    spread_contexts: HashTable = field(repr=False)
    discounts: tuple[float, float, float]

    def get(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each n-gram's count (0 if unseen) and context statistics (zeros if the context is unseen)."""
        shard_ids, keys, context_hashes, is_salted = self.layout.place(ngrams)
        sort_idx = np.argsort(shard_ids.astype(np.uint64) << 32 | keys >> 32)
        rows = np.zeros((len(keys), 1 + NUM_CONTEXT_STATS), np.int64)
        for shard_id, run in iter_runs(shard_ids[sort_idx]):
            if file_name := self.shards[shard_id]:
                rows[sort_idx[run]] = self._search(
                    map_shard(self.folder, file_name), keys[sort_idx[run]]
                )
        rows[is_salted, 1:] = self.spread_contexts.get(context_hashes[is_salted])
        return rows[:, 0], rows[:, 1:]

    def _search(
        self, shard: dict[str, np.ndarray], lookup_keys: np.ndarray
    ) -> np.ndarray:
        keys = shard["keys"]
        word_id_limit = 1 << self.layout.word_bits
        positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
        positions -= keys[positions] ^ lookup_keys >= word_id_limit
        diff_bits = keys[positions] ^ lookup_keys
        rows = (
            shard["rows"]
            .reshape(-1, 1 + NUM_CONTEXT_STATS)
            .take(shard["codes"][positions], axis=0)
        )
        rows[diff_bits >= word_id_limit] = 0
        rows[:, 0] *= diff_bits == 0
        return rows
