"""Five-stage pipeline from raw documents to packed training sequences. Each stage writes a table for the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.jaccard import drop_near_duplicates
from rackledger.llm.line_dedup import apply_bitmaps, keep_bitmaps
from rackledger.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from rackledger.llm.packing import split_into_pieces, pack_pieces
from rackledger.llm.quality import fit_quality_model, score_quality
from rackledger.llm.queries import (
    CONTEXT_TOKENS,
    MIN_QUALITY,
    read_table,
    training_labels,
)
from rackledger.llm.runtime import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Keep all if there are none."""
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("quality.score") >= MIN_QUALITY).select("row.*")


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in at least ten documents, keeping the first occurrence so that one copy remains.

    Documents reduced to whitespace are dropped. Those with no lines removed are kept unchanged, even if null or empty.
    """
    texts = docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    cleaned = apply_bitmaps(texts, keep_bitmaps(docs, keep_first=True))
    is_unchanged = F.col("n_dropped") == 0
    row = F.col("row")
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(is_unchanged, row["n_chars"]).otherwise(F.length("text"))
        )
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S")).select(
        "text", row.alias("row")
    )
    return filtered.select("text", "row.*").select(
        *(f"`{column}`" for column in docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id in each group.

    Documents without words are always kept.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2, 3 (null source last). Copies keep their id."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces and pack them into training sequences.

    Null text is treated as empty. Each piece keeps its token ``ids``, so ``assemble_sequences`` needs no other input.
    """
    return pack_pieces(split_into_pieces(docs, CONTEXT_TOKENS), CONTEXT_TOKENS).pieces


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_recurring_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
