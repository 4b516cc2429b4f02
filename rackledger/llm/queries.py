"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.html_text import extract_main_text
from rackledger.llm.jaccard import jaccard_components
from rackledger.llm.language_model import fit_language_model, score_texts
from rackledger.llm.line_dedup import apply_bitmaps, keep_bitmaps
from rackledger.llm.mixing import assign_cyclic_weights, plan_mix
from rackledger.llm.neighbours import nearest_neighbours
from rackledger.llm.packing import split_into_pieces, pack_pieces
from rackledger.llm.quality import fit_quality_model, score_quality
from rackledger.llm.runtime import prepare_session
from rackledger.llm.token_counts import count_tokens
from rackledger.sources import files

MIN_QUALITY = 0.3
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(files.join(data_dir, f"{name}.parquet"))


def held_out(num_folds: int) -> Column:
    """Return a predicate for the one fold out of ``num_folds`` that is held out from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for the 80% training split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out(5))
        .select("doc_id", F.col("quality").alias("label"))
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its token ids."""
    pieces = split_into_pieces(documents, CONTEXT_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    ).pieces


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_quality_model(documents, training_labels(spark, data_dir))
    )
    predicted = (F.col("quality.score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        held_out(5).alias("held_out"),
        "quality.score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with cyclic source weights 1, 2, 3 and at most three epochs each."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the manifest."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 85% on four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), words=4, percent=85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model fitted on the 90% training split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out(10)))
    return score_texts(documents, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "likelihood.n_tokens",
        "likelihood.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "likelihood.base_score",
        "likelihood.score",
        "likelihood.perplexity",
    )


def recurring_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and a digest of each remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return apply_bitmaps(documents, keep_bitmaps(documents)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
