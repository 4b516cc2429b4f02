"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), without Python UDFs.

A source's target implies a fractional number of copies of each of its documents. Rounding them independently would
add random error to the total. Instead, each pivotal step moves fractional mass between two documents until one of
them is rounded up or down. A step preserves the total word count and each document's expected copies, so only one
document per source is left to round at the end.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.llm.runtime import shuffle_hash_join, stage, staged
from rackledger.operators.joins import join_null_safe, with_totals
from rackledger.operators.running import with_running_counts
from rackledger.session import configure

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(documents: DataFrame, cycle_length: int = 3) -> DataFrame:
    """Assign each ``source`` a ``weight`` cycling from 1 to ``cycle_length``, in code point order with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"last": F.isnull("source"), "sources": F.lit(1)})
    )
    ranked = with_running_counts(sources, [], ["last", "source"], ["sources"])
    return ranked.select(
        "source", (F.col("sources_before") % cycle_length + 1).alias("weight")
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size`` and weighted ``target`` in words, redistributing any excess over its cap.

    Repeated redistribution converges to a single water-filling level of words per unit weight. Sources reach their
    caps in order of size per weight. Treating any prefix of that order as capped never overestimates the level, and
    the correct prefix gives it exactly, so the level is the maximum over all prefixes.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = join_null_safe(
        source_sizes, source_weights, ["source"], "left"
    ).withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "cap": max_copies * F.col("source_size"),
        }
    )
    sources = stage(sources.withColumn("cap_level", F.try_divide("cap", "weight")))
    running_totals = with_running_counts(
        sources, [], ["cap_level", "source"], ["source_size", "weight"]
    )
    zero_weight_size = F.sum(
        F.when(F.col("weight") == 0, F.col("source_size")).otherwise(0)
    )
    capped_words = max_copies * (F.col("source_size_before") - F.col("idle_size"))
    level = F.try_divide(
        share * F.col("source_size_total") - capped_words,
        F.col("weight_total") - F.col("weight_before"),
    )
    running_totals = stage(with_totals(running_totals, [], idle_size=zero_weight_size))
    with_level = with_totals(
        running_totals, [], level=F.max(F.when(F.col("weight") > 0, level))
    )
    target = F.least(
        F.col("cap").cast("double"),
        F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)),
    )
    return with_level.select("source", "source_size", target.alias("target"))


def _hash_to_uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def _apply_pivotal_step(state: Column, candidate: Column, salt: Column) -> Column:
    """Apply one pivotal step to the pivot in ``state`` and the next candidate, each with a ``mass`` in words.

    One of the two receives their combined mass up to its size, chosen with a probability that preserves both
    expectations. If the receiver reaches its size, it is rounded up and the donor becomes the pivot with the
    remainder. Otherwise, the donor is rounded down and the receiver becomes the pivot.
    """
    pivot = state["pivot"]
    pivot_gain = F.least(pivot["size"] - pivot["mass"], candidate["mass"])
    candidate_gain = F.least(candidate["size"] - candidate["mass"], pivot["mass"])
    pivot_receives = (
        _hash_to_uniform(salt, candidate["ticket"]) * (pivot_gain + candidate_gain)
        < candidate_gain
    )
    total_mass = pivot["mass"] + candidate["mass"]

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        rounded_up = F.struct(
            donor.withField("mass", total_mass - receiver["size"]).alias("pivot"),
            F.array_append(state["winners"], receiver["doc_id"]).alias("winners"),
        )
        merged = F.struct(
            receiver.withField("mass", total_mass).alias("pivot"),
            state["winners"].alias("winners"),
        )
        return F.when(total_mass >= receiver["size"], rounded_up).otherwise(merged)

    return F.when(pivot_receives, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def select_pivotal_sample(candidates: DataFrame, fan_in: int, seed: int) -> DataFrame:
    """Return the ``source`` and ``doc_id`` of the candidates rounded up by a tree reduction of pivotal steps.

    Each candidate has a ``mass`` out of its ``size`` in words, and the number of ``rows`` in its source. Each tree
    node reduces about ``fan_in`` candidates to one pivot, so a large source is distributed across many tasks.
    """
    doc_hash = F.xxhash64(F.lit(seed), "source", "doc_id")
    pending = candidates.select(
        "source",
        F.col("rows").alias("nodes"),
        F.pmod(doc_hash, F.col("rows")).alias("node"),
        F.struct(doc_hash.alias("ticket"), "doc_id", "size", "mass").alias("pivot"),
    )
    node_docs = F.col("entrants")
    initial = F.struct(
        node_docs[0].alias("pivot"), F.slice(node_docs["doc_id"], 1, 0).alias("winners")
    )
    remaining = F.slice(node_docs, 2, F.size(node_docs))
    is_root = F.col("nodes") == 1
    pivot_rounds_up = is_root & (2 * F.col("pivot.mass") >= F.col("pivot.size"))
    selected_ids = F.when(
        pivot_rounds_up, F.array_append("winners", F.col("pivot.doc_id"))
    ).otherwise(F.col("winners"))

    levels = []
    while not levels or not pending.isEmpty():
        salt = F.lit(len(levels))
        num_nodes = F.ceil(F.col("nodes") / fan_in)
        level = stage(
            pending.groupBy(
                "source",
                num_nodes.alias("nodes"),
                (F.col("node") % num_nodes).alias("node"),
            )
            .agg(F.sort_array(F.collect_list("pivot")).alias("entrants"))
            .withColumn(
                "result",
                F.aggregate(
                    remaining,
                    initial,
                    lambda acc, doc: _apply_pivotal_step(acc, doc, salt),
                ),
            )
            .select("source", "nodes", "node", "result.*")
        )
        levels.append(level.select("source", F.explode(selected_ids).alias("doc_id")))
        pending = level.filter(~is_root)
    return reduce(DataFrame.unionByName, levels)


@staged
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Plan the copies of each document, returning doc_id, source, size (words), source_size, target and ``copies``.

    The fraction ``share`` of all words is allocated to sources by ``weights``, capped at ``max_copies`` times each
    source's size. Each source's word count is within half a document of its target, and the plan is deterministic
    for a given seed.

    A null source forms its own group, and a source without a positive weight gets no copies. A document with no words
    gets its source's sampling rate rounded down. Rows with the same id and source, including nulls, are rounded
    together but not deduplicated. Other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    configure(documents.sparkSession)
    doc_sizes = stage(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    row_counts = doc_sizes.groupBy("source").agg(F.count("*").alias("rows"))
    targets = compute_source_targets(doc_sizes, weights, share, max_copies).withColumn(
        "rate", rate
    )
    targets = stage(join_null_safe(targets, row_counts, ["source"]))

    sizes_by_key = doc_sizes.groupBy("source", "doc_id").agg(
        F.sum("size").alias("size")
    )
    candidates = join_null_safe(sizes_by_key, targets, ["source"]).withColumn(
        "mass", F.col("rate") % 1 * F.col("size")
    )
    selected = select_pivotal_sample(
        candidates.filter(F.col("mass") > 0), fan_in, seed
    ).withColumn("won", F.lit(1))

    plan = join_null_safe(
        join_null_safe(doc_sizes, targets, ["source"]),
        selected,
        ["source", "doc_id"],
        "left",
    )
    copies = F.floor("rate") + F.coalesce("won", F.lit(0))
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``documents`` by its planned number of copies."""
    copy_counts = (
        plan.filter(F.col("copies") > 0).select("source", "doc_id", "copies").distinct()
    )
    rows = documents.select("source", "doc_id", F.struct("*").alias("document"))
    repeats = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        shuffle_hash_join(rows, copy_counts, ["source", "doc_id"], "inner")
        .select("document", repeats)
        .select("document.*")
    )
