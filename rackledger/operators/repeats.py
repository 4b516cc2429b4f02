"""Detect rows with duplicate keys without shuffling the unique majority.

Only key hashes are shuffled. Duplicate hashes are added to a Bloom filter, and every row is checked against it
map-side. The filter has no false negatives. It does have false positives, increasingly so once it reaches its
maximum size, so it only selects candidates for comparison and never affects the comparison's result.
Hourly readings shuffle even less: one row per source and day, with a bit-packed counter for each hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.dates import HOURS_PER_DAY, MICROS_PER_HOUR, hour_number
from rackledger.functions.numeric import zero_if_null
from rackledger.operators.reshape import Parts
from rackledger.sources.workspace import materialize, materialize_and_cleanup

# 16 MB per task. The false positive rate stays below 2% for up to ten million duplicate keys.
MAX_FILTER_WORDS = 1 << 21

_KEYS_PER_WORD = 2
_PAGE_BITS = 12
_HASH_COLUMN = "_key_hash"


def _word_index(words: int) -> Column:
    return F.pmod(F.shiftright(_HASH_COLUMN, 18), F.lit(words)).cast("int")


def _bit_mask() -> Column:
    """Build a mask of up to three bits from the low 18 hash bits, which the word index doesn't use."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )


def _collect_bits_by(position: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(position, "bits")))["bits"]


def _build_duplicate_bloom_filter(hashes: DataFrame) -> DataFrame:
    """Return a single row containing the Bloom filter as an array of 64-bit words."""
    duplicate_hashes = materialize(hashes)
    num_words = min(duplicate_hashes.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    zero_words = hashes.sparkSession.range(0, num_words, numPartitions=1).withColumn(
        "bits", F.lit(0)
    )
    return (
        duplicate_hashes.select(
            _word_index(num_words).alias("word"), _bit_mask().alias("bits")
        )
        .union(zero_words)
        .withColumn("page", F.shiftright("word", _PAGE_BITS))
        .repartition("page")
        .groupBy("page", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("page")
        .agg(_collect_bits_by("word").alias("bits"))
        .agg(F.flatten(_collect_bits_by("page")).alias("words"))
    )


def _with_hash(rows: DataFrame, *key: Column | str) -> DataFrame:
    # A nondeterministic expression blocks predicate pushdown, which would re-parse the key on every use of the hash.
    return rows.withColumn(
        _HASH_COLUMN, F.when(F.spark_partition_id() >= 0, F.xxhash64(*key))
    )


def _split_by_bloom_filter(hashed_df: DataFrame, duplicates_df: DataFrame) -> Parts:
    bloom_filter = materialize_and_cleanup(
        hashed_df.sparkSession,
        lambda: _build_duplicate_bloom_filter(duplicates_df.select(_HASH_COLUMN)),
    )
    word = F.get(
        bloom_filter.scalar(),
        _word_index(bloom_filter.select(F.size("words")).first()[0]),
    )
    is_candidate = _bit_mask().bitwiseAND(F.bitwise_not(word)) == 0
    return Parts(
        hashed_df.filter(~is_candidate).drop(_HASH_COLUMN),
        materialize(hashed_df.filter(is_candidate).drop(_HASH_COLUMN)),
    )


def split_duplicate_candidates(rows: DataFrame, key: Sequence[Column | str]) -> Parts:
    """Split rows into those known to be unique (``settled``) and eagerly materialized duplicate candidates (``rest``).

    Rows with the same key always end up in the same part. Nulls compare equal, as in ``groupBy``.
    """
    hashed_df = _with_hash(rows, *key)
    return _split_by_bloom_filter(
        hashed_df, hashed_df.groupBy(_HASH_COLUMN).count().filter(F.col("count") > 1)
    )


def split_duplicate_reading_candidates(
    rows: DataFrame, timestamp_col: str, source: str
) -> Parts:
    """Split readings like ``split_duplicate_candidates``, keyed by ``timestamp_col`` and ``source``.

    A source's readings for one day are shuffled as one row if they are whole hours apart, otherwise as separate rows.
    """
    hour = F.col("hour")
    seen_mask = F.col("seen")
    duplicate_counts = F.col("again")
    # Each hour has a two-bit duplicate counter. On overflow, the decoded total falls short of the row count,
    # and all of that day's readings become candidates.
    hour_bit = F.expr("shiftleft(1L, 2 * hour)")
    decoded_total = (
        F.bit_count(seen_mask)
        + F.bit_count(duplicate_counts)
        + F.bit_count(duplicate_counts.bitwiseAND(F.shiftleft(seen_mask, 1)))
    )
    duplicate_mask = F.when(
        decoded_total == F.col("readings"),
        duplicate_counts.bitwiseOR(F.shiftright(duplicate_counts, 1)),
    ).otherwise(seen_mask)
    duplicates_df = (
        rows.select(
            F.col(timestamp_col).alias("instant"), F.col(source).alias("source")
        )
        .withColumn(
            "hour",
            zero_if_null(F.pmod(hour_number("instant"), F.lit(HOURS_PER_DAY))).cast(
                "int"
            ),
        )
        .groupBy(
            "source", (F.unix_micros("instant") - hour * MICROS_PER_HOUR).alias("start")
        )
        .agg(
            F.count("*").alias("readings"),
            F.bit_or(hour_bit).alias("seen"),
            F.try_sum(hour_bit).alias("counts"),
        )
        .filter(F.col("readings") > F.bit_count(seen_mask))
        .withColumn("again", F.col("counts") - seen_mask)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .filter(F.getbit(duplicate_mask, 2 * hour) == 1)
        .withColumn(
            "instant", F.timestamp_micros(F.col("start") + hour * MICROS_PER_HOUR)
        )
    )
    return _split_by_bloom_filter(
        _with_hash(rows, timestamp_col, source),
        _with_hash(duplicates_df, "instant", "source"),
    )
