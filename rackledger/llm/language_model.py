"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark writes the n-gram counts to files of sorted hashes. Workers memory-map these files, so scoring needs no shuffle or
broadcast, and the model can be far larger than a worker's memory.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.arrays import distinct, row_sums
from rackledger.llm.ngram_counts import count_ngrams, count_words
from rackledger.llm.ngram_tables import (
    HashTable,
    NgramLayout,
    NgramTable,
    build_ngrams,
    hash_tokens,
)
from rackledger.llm.runtime import prepare_session
from rackledger.llm.texts import iter_chunks
from rackledger.sources import files
from rackledger.sources.workspace import scratch_folder, scratch_scope

_CHUNK_BYTES = 4 << 20
_BASE_SMOOTHING = 0.1
_MANIFEST = "model.json"
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """Shard locations of a fitted model. ``tokens`` and ``types`` are the total and distinct training token counts."""

    words: HashTable
    tables: list[NgramTable]
    tokens: int
    types: int

    def probabilities(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context.

        Unigrams are interpolated with a uniform distribution over the vocabulary and the unknown token.
        """
        ngrams = build_ngrams(token_ids, offsets, len(self.tables))
        unique_indices, ranks = distinct(token_ids)
        probs = _interpolate(
            self.tables[0], ngrams[-1:, unique_indices], 1 / (self.types + 1)
        )[ranks]
        for order, table in enumerate(self.tables[1:], 2):
            probs = _interpolate(table, ngrams[-order:], probs)
        return probs


def _interpolate(
    table: NgramTable, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
) -> np.ndarray:
    """Discount each count and redistribute each context's discounted mass according to ``lower_order_probs``."""
    counts, context_stats = table.get(ngrams)
    discounts = np.array([0, *table.discounts])
    total = context_stats[:, 0]
    backoff_mass = sum(
        context_stats[:, bucket] * discounts[bucket] for bucket in (1, 2, 3)
    )
    discounted_counts = counts - discounts[np.minimum(counts, 3)]
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )


def fit_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    ngrams_per_shard: int = 1_000_000,
) -> LanguageModel:
    """Count the n-grams in ``text`` and save the model to ``folder``, which defaults to a shared scratch folder.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. A null or empty
    text has only that token, and duplicate rows are counted each time. A model fitted on no rows assigns probability 1
    to every text.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = prepare_session(documents.sparkSession)
    folder = files.canonical(spark, folder or scratch_folder(spark))
    files.make_folder(spark, folder)
    with scratch_scope():
        texts = documents.select("text")
        vocab, layout, num_tokens, vocab_size = count_words(
            texts, folder, ngrams_per_shard
        )
        model = LanguageModel(
            vocab,
            count_ngrams(texts, vocab, layout, order, ngrams_per_shard),
            num_tokens,
            vocab_size,
        )
    files.write_text(spark, files.join(folder, _MANIFEST), json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model most recently saved to ``folder``."""
    if (manifest_json := files.read_text(spark, files.join(folder, _MANIFEST))) is None:
        raise FileNotFoundError(f"{folder} holds no language model")
    manifest = json.loads(manifest_json)
    tables = [
        NgramTable(
            **spec
            | {
                "layout": NgramLayout(**spec["layout"]),
                "spread_contexts": HashTable(**spec["spread_contexts"]),
            }
        )
        for spec in manifest["tables"]
    ]
    return LanguageModel(
        HashTable(**manifest["words"]), tables, manifest["tokens"], manifest["types"]
    )


def _score(texts: list[bytes], model: LanguageModel) -> pa.StructArray:
    hashes, offsets = hash_tokens(texts)
    token_ids, counts = model.words.get(hashes).T
    unigram_probs = (counts + _BASE_SMOOTHING) / (
        model.tokens + _BASE_SMOOTHING * (model.types + 1)
    )
    n_tokens = np.diff(offsets)
    n_known = row_sums(counts > 0, offsets)
    base_score = row_sums(np.log10(unigram_probs), offsets)
    score = row_sums(
        np.log10(model.probabilities(token_ids.astype(np.uint32), offsets)), offsets
    )
    return pa.StructArray.from_arrays(
        [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)],
        list(_SCORE_FIELDS),
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``likelihood`` struct with the ``score`` (log10 probability) and ``perplexity`` of the whole ``text``.

    The struct also holds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (a unigram baseline
    with add-0.1 smoothing). A null text is scored as empty. Rows are scored independently, other columns pass through,
    and an existing ``likelihood`` column is replaced.
    """
    prepare_session(documents.sparkSession)

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _SCORE_FIELDS.items())
    )
    def compute_likelihood(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score(texts, model) for _, texts in iter_chunks(column, _CHUNK_BYTES)]
        )

    return documents.withColumn("likelihood", compute_likelihood("text"))
