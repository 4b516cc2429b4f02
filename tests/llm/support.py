"""Small corpora and reference implementations for the corpus operator tests."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rackledger.llm.vocabularies import read_tokenizer

TOKENIZER = Tokenizer.from_str(read_tokenizer())

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts that cover the edge cases of every rule.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "ÉÉ Éé\N{NO-BREAK SPACE}x \N{IDEOGRAPHIC SPACE} 漢字 \N{GRINNING FACE}\x00\x1c end\r\n",
    "w" * 70_000,
    "again " * 30_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that rarely repeat."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows, sources=None) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or from ``(doc_id, text)`` pairs."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        "source": pa.array(sources or ["web"] * len(pairs), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def read_parquet_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_duckdb_query(statement: str, documents: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return connection.sql(statement).to_arrow_table()


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = words(text)
    return frozenset(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def compute_brute_force_components(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = [get_shingles(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in range(len(texts))
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice([[], ["x"], ["y"], [tokens[index], "x"]])
    return " ".join(tokens)


def count_valid_sequences(segments: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for segment in sorted(
        segments, key=lambda segment: (segment["offset"], segment["length"] or 0)
    ):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"] or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)
