"""Exact token counts in one pass without a shuffle.

Most lookups hit a small broadcast table of frequent pre-tokens. Misses fall back to the worker's local cache and then
to the tokenizer. Neither cache tier affects the counts; they only reduce tokenizer calls.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.llm.arrays import distinct, row_sums
from rackledger.llm.pretokens import CachedEncoder, worker_encoder
from rackledger.llm.runtime import prepare_session
from rackledger.llm.texts import iter_chunks
from rackledger.llm.vocabularies import read_tokenizer

# Each slot takes nine bytes, so the broadcast table has a fixed size of 4.7 MB.
_SLOT_BITS = 19
_FREQUENT_PRETOKENS = 1 << 17
_SAMPLE_TASKS = 6


class _Tally(NamedTuple):
    """Pre-token hashes with their lengths in tokens and occurrence counts."""

    hashes: np.ndarray
    lengths: np.ndarray
    seen: np.ndarray

    def most_frequent(self) -> "_Tally":
        """Sum the counts by hash and return the most frequent pre-tokens, in ascending order of frequency."""
        unique_idx, inverse_idx = distinct(self.hashes)
        counts = np.bincount(inverse_idx, self.seen).astype(np.int64)
        top_idx = np.argsort(counts)[-_FREQUENT_PRETOKENS:]
        return _Tally(
            self.hashes[unique_idx[top_idx]],
            self.lengths[unique_idx[top_idx]],
            counts[top_idx],
        )


class TokenLengthTable:
    """Lookup table of token counts for frequent pre-tokens. On a slot collision, the more frequent one is kept."""

    def __init__(self, frequencies: _Tally):
        fits_uint8 = frequencies.lengths <= np.iinfo(np.uint8).max
        hashes = frequencies.hashes[fits_uint8].view(np.uint64)
        self.hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.lengths = np.zeros(1 << _SLOT_BITS, np.uint8)
        self.hashes[self._slots(hashes)] = hashes
        self.lengths[self._slots(hashes)] = frequencies.lengths[fits_uint8]

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _SLOT_BITS)).view(np.int64)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return each pre-token's length in tokens, or 0 on a miss."""
        slots = self._slots(hashes)
        return np.where(self.hashes[slots] == hashes, self.lengths[slots], 0).astype(
            np.int32
        )


def build_length_table(
    documents: DataFrame, tokenizer: Broadcast, sample_documents: int
) -> TokenLengthTable:
    """Build the table from about ``sample_documents`` texts. A fixed number of tasks each return a bounded result."""

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value)
        frequencies = _Tally(*np.zeros((3, 0), np.int64))
        for batch in batches:
            for _, texts in iter_chunks(batch["text"]):
                pretokens, _ = encoder.split(texts)
                chunk_stats = (
                    pretokens.hashes.view(np.int64),
                    encoder.count(pretokens),
                    np.ones_like(pretokens.starts),
                )
                frequencies = _Tally(
                    *map(np.concatenate, zip(frequencies, chunk_stats))
                ).most_frequent()
        yield pa.record_batch(frequencies._asdict())

    fraction = min(1.0, sample_documents / max(documents.count(), 1))
    sample = (
        documents.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    )
    partial_counts = sample.mapInArrow(
        count_pretokens, "hashes long, lengths long, seen long"
    ).toArrow()
    return TokenLengthTable(
        _Tally(
            *(column.to_numpy() for column in partial_counts.columns)
        ).most_frequent()
    )


def _count_batch_tokens(
    texts: list[bytes], table: TokenLengthTable, encoder: CachedEncoder
) -> np.ndarray:
    pretokens, offsets = encoder.split(texts)
    lengths = table.get(pretokens.hashes)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = encoder.count(pretokens.take(misses))
    return row_sums(lengths, offsets)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sample_documents: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens``: the token count of the full ``text``, without added BOS or EOS tokens.

    Special token strings in a text follow the tokenizer library's behaviour. Null and empty texts have 0 tokens.
    Rows are counted independently, including duplicates. Other columns pass through, and an existing ``n_tokens``
    column is replaced.
    """
    context = prepare_session(documents.sparkSession).sparkContext
    tokenizer = context.broadcast(read_tokenizer(tokenizer_path))
    table = context.broadcast(
        build_length_table(documents, tokenizer, sample_documents)
    )

    @F.arrow_udf("long")
    def token_count(column: pa.Array) -> pa.Array:
        counts = np.zeros(len(column), np.int64)
        for rows, texts in iter_chunks(column):
            counts[rows] = _count_batch_tokens(
                texts, table.value, worker_encoder(tokenizer.value)
            )
        return pa.array(counts)

    return documents.withColumn("n_tokens", token_count("text"))
