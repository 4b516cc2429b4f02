"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global token orderings.

Two similar sets must share a prefix token under any token ordering. Candidate pairs are generated by joining on a
prefix token of the first ordering, and must share one under every other ordering before their full sets are compared.
All orderings put rare tokens first, and differ among tokens of similar frequency.

A large cluster of near-duplicates has too many edges to enumerate, and components need only enough to connect it.
To compute them, the sets sharing a token are compared with a few pivots at a time, skipping pairs already known to be
connected. A token is finished once all its sets are connected or have been pivots, so no edge between components is
missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.llm.arrays import GOLDEN_RATIO_64
from rackledger.llm.runtime import shuffle_hash_join, prepare_session, stage, staged
from rackledger.llm.shingles import HASH_BITS, build_shingle_sets
from rackledger.operators.components import connected_components
from rackledger.operators.joins import prepare_skew_join_lookup

_PARITY_WORDS = 8
_PIVOT_GROWTH = 64
_LINKS_PER_TASK = 500_000
_SIGNATURE_SCHEMA = "prefixes array<array<long>>, rarer array<long>, parity array<long>"


class JaccardJoinResult(NamedTuple):
    """``members``: each row's doc_id and ``set_id``. ``pairs``: each matching ``set_id_a`` and ``set_id_b``, once."""

    members: DataFrame
    pairs: DataFrame


def _with_signatures(shingle_sets: DataFrame, percent: int, orders: int) -> DataFrame:
    """Add a ``node`` id to each set, along with the signature columns used to filter candidates.

    These are its ``prefixes`` under each ordering, the number of shingles ``rarer`` than each token of the first
    prefix, and a ``parity`` bitmap of its tokens. Shingles not shared with any other set rank first in every ordering.
    """
    masks = (
        np.arange(orders, dtype=np.uint64) * GOLDEN_RATIO_64 >> 64 - HASH_BITS
    ).view(np.int64)

    def compute_signature(tokens: np.ndarray, size: int) -> tuple:
        num_unshared = size - len(tokens)
        prefix_length = len(tokens) + size * percent // -100 + 1
        prefixes = np.sort(tokens ^ masks[:, None])[:, :prefix_length]
        rarer_counts = num_unshared + np.searchsorted(
            prefixes[0], prefixes[0] >> HASH_BITS << HASH_BITS
        )
        parity_bits = (
            np.bincount(tokens % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS) % 2
        )
        return (
            list(prefixes.copy()),
            rarer_counts,
            np.packbits(parity_bits).view(np.int64),
        )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = (row.values.to_numpy() for row in batch["tokens"])
            new_columns = map(
                pa.array,
                zip(*map(compute_signature, tokens, batch["size"].to_pylist())),
            )
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, "prefixes", "rarer", "parity"],
            )

    sets_with_signatures = shingle_sets.mapInArrow(
        add_signatures,
        f"set_id binary, size long, tokens array<long>, {_SIGNATURE_SCHEMA}",
    )
    return sets_with_signatures.withColumn("node", F.monotonically_increasing_id())


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each set's first prefix into one row per token. Sets with fewer rarer shingles have lower ``oddness``."""
    num_unshared = (F.col("size") - F.size("tokens")).alias("unshared")
    entries = F.posexplode(
        F.arrays_zip(F.col("prefixes")[0].alias("token"), "rarer")
    ).alias("index", "entry")
    parity_columns = [
        F.col("parity")[word].alias(f"parity_{word}") for word in range(_PARITY_WORDS)
    ]
    tie_breaker = F.shiftrightunsigned(F.xxhash64("node"), 32)
    return (
        sets.select(
            "node",
            F.col("node").alias("label"),
            "size",
            num_unshared,
            *parity_columns,
            entries,
        )
        .withColumns(
            {
                "token": F.col("entry.token"),
                "position": F.col("unshared") + F.col("index"),
                "oddness": F.shiftleft("entry.rarer", 32) + tie_breaker,
            }
        )
        .drop("index", "entry")
    )


def _get_multi_label_postings(postings: DataFrame, step: int) -> DataFrame:
    """Return the postings of tokens whose sets have multiple labels, with a ``pivot`` flag.

    Each token's set with the lowest ``oddness`` is a pivot, as it is the most likely original of a cluster. More pivots
    are sampled from outside the token's largest group, at a rate that grows with each step. All tokens sample on the
    same per-node hash so that they generate the same pairs.
    """
    label_stats = postings.groupBy("token", "label").agg(
        F.count("*").alias("sets"), F.min("oddness").alias("least_odd")
    )
    token_stats = label_stats.groupBy("token").agg(
        F.max_by("label", "sets").alias("largest"),
        (F.sum("sets") - F.max("sets")).alias("outsiders"),
        F.min("least_odd").alias("least_odd"),
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64("node", F.lit(step)), 11) / float(
        1 << 53
    )
    is_sampled = (F.col("label") != F.col("largest")) & (
        hash_fraction * F.col("outsiders") < float(_PIVOT_GROWTH**step - 1)
    )
    is_pivot = is_sampled | (F.col("oddness") == F.col("least_odd"))
    multi_label_postings = postings.join(
        prepare_skew_join_lookup(token_stats.filter("outsiders > 0"), "token"), "token"
    )
    return multi_label_postings.select(*postings.columns, is_pivot.alias("pivot"))


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (size_sum - overlap)


def _candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Pair pivots with differently labelled sets, pruning with the positional and parity bitmap filters."""
    col_a, col_b = (lambda name, side=side: F.col(f"{side}.{name}") for side in "ab")
    size_sum = col_a("size") + col_b("size")
    max_overlap = F.least(
        col_a("size") - col_a("position"), col_b("size") - col_b("position")
    )
    hamming_distances = (
        F.bit_count(col_a(f"parity_{word}").bitwiseXOR(col_b(f"parity_{word}")))
        for word in range(_PARITY_WORDS)
    )
    min_symmetric_diff = reduce(
        add, hamming_distances, col_a("unshared") + col_b("unshared")
    )
    passes_filters = _meets_jaccard_threshold(
        max_overlap, size_sum, percent
    ) & _meets_jaccard_threshold(
        F.shiftright(size_sum - min_symmetric_diff, 1), size_sum, percent
    )

    pairs = postings.filter("pivot").alias("a").join(postings.alias("b"), "token")
    return (
        pairs.filter((col_a("label") != col_b("label")) & passes_filters)
        .select(
            F.least(col_a("node"), col_b("node")).alias("node_a"),
            F.greatest(col_a("node"), col_b("node")).alias("node_b"),
            F.least(col_a("label"), col_b("label")).alias("label_a"),
            F.greatest(col_a("label"), col_b("label")).alias("label_b"),
        )
        .distinct()
    )


def _join_set_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        names = ["node", *columns]
        pairs = pairs.join(
            sets.select(names).toDF(*(f"{name}_{side}" for name in names)),
            f"node_{side}",
        )
    return pairs


def _links(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidates that pass every prefix filter and meet the Jaccard threshold, with their ``similarity``."""
    prefix_matches = F.zip_with(
        "prefixes_a", "prefixes_b", lambda a, b: F.size(F.array_intersect(a, b)) > 0
    )
    filtered_pairs = (
        _join_set_columns(candidates, sets, "prefixes")
        .filter(F.array_min(prefix_matches))
        .select(candidates.columns)
    )
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    size_sum = F.col("size_a") + F.col("size_b")
    similar_pairs = _join_set_columns(
        filtered_pairs, sets, "set_id", "size", "tokens"
    ).filter(_meets_jaccard_threshold(overlap, size_sum, percent))
    return similar_pairs.withColumn("similarity", overlap / (size_sum - overlap))


def _find_partition_roots(edges: DataFrame) -> DataFrame:
    """Run union-find on each partition's edges and return every ``node`` with its partition-local ``root``."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parents[parent]
            return node

        for batch in batches:
            for a, b in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        yield pa.record_batch(
            {
                "node": pa.array(parents, pa.int64()),
                "root": pa.array(map(find_root, parents), pa.int64()),
            }
        )

    return edges.mapInArrow(run_union_find, "node long, root long")


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _merge_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``. Only nodes in multiple partitions connect local roots."""
    roots = stage(
        _find_partition_roots(edges.repartition(edges.count() // _LINKS_PER_TASK + 1))
    )
    min_roots = prepare_skew_join_lookup(
        roots.groupBy("node").agg(F.min("root").alias("label")), "node"
    )
    global_components = connected_components(
        roots.join(min_roots, "node").select("root", "label")
    )
    return stage(
        _relabel(min_roots, global_components).withColumnRenamed("label", "component")
    )


def _label_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Assign a ``label`` to each ``set_id``. Two sets share a label if and only if they are in the same component."""
    labels = sets.select("set_id", F.col("node").alias("label"))
    postings = _build_postings(sets)
    for step in count():
        multi_label_postings = stage(_get_multi_label_postings(postings, step))
        if multi_label_postings.isEmpty():
            return labels
        postings = multi_label_postings.filter("NOT pivot").drop("pivot")
        candidates = stage(_candidates(multi_label_postings, percent))
        if candidates.isEmpty():
            continue
        nodes = candidates.select(F.explode(F.array("node_a", "node_b")).alias("node"))
        edges = stage(
            _links(candidates, stage(sets.join(nodes, "node", "semi")), percent).select(
                "label_a", "label_b"
            )
        )
        if not edges.isEmpty():
            components = _merge_components(edges)
            labels = _relabel(labels, components)
            postings = _relabel(postings, components)


def _build_members_and_sets(
    documents: DataFrame, words: int, percent: int, orders: int
) -> tuple[DataFrame, DataFrame]:
    if words < 1 or orders < 1 or not 0 < percent <= 100:
        raise ValueError("words and orders must be positive, and percent from 1 to 100")
    prepare_session(documents.sparkSession)
    members, shingle_sets = build_shingle_sets(documents, words, percent)
    return members, stage(_with_signatures(shingle_sets, percent, orders))


def jaccard_join(
    documents: DataFrame, words: int = 5, percent: int = 80, orders: int = 3
) -> JaccardJoinResult:
    """Return each row's shingle set id and all matching pairs of distinct sets, with their ``similarity``.

    Exact duplicates share a set and add no pairs, but a cluster of near-duplicates produces one pair per edge. If only
    the clusters are needed, use ``jaccard_components``, whose text and row handling also applies here.
    """
    members, sets = _build_members_and_sets(documents, words, percent, orders)
    edges = _links(
        _candidates(_build_postings(sets).withColumn("pivot", F.lit(True)), percent),
        sets,
        percent,
    )
    ordered_ids = F.least("set_id_a", "set_id_b").alias("set_id_a"), F.greatest(
        "set_id_a", "set_id_b"
    ).alias("set_id_b")
    return JaccardJoinResult(members, edges.select(*ordered_ids, "similarity"))


@staged
def jaccard_components(
    documents: DataFrame, words: int = 5, percent: int = 80, orders: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``. Words
    are split on ASCII whitespace, and A to Z are lowercased. A null text, or one without words, matches nothing.
    Duplicate rows are preserved. A row with a null id matches like any other, but never determines the component id.
    Other columns are ignored.
    """
    members, sets = _build_members_and_sets(documents, words, percent, orders)
    labels = _label_sets(sets, percent)

    group_key = F.coalesce(F.concat(F.lit("label "), "label"), F.hex("set_id")).alias(
        "group"
    )
    labelled_members = stage(
        members.join(labels, "set_id", "left").select("doc_id", "n_shingles", group_key)
    )
    min_ids = prepare_skew_join_lookup(
        labelled_members.groupBy("group").agg(F.min("doc_id").alias("least_id")),
        "group",
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("doc_id")
    )
    return labelled_members.join(min_ids, "group").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each component. Duplicate ids keep the smallest row; null ids are dropped."""
    components = jaccard_components(documents, words, percent)
    retained_ids = components.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("component_id").alias("component_id")
    )
    retained_ids = stage(retained_ids.filter(F.col("doc_id") == F.col("component_id")))
    rows = documents.select("doc_id", F.struct("*").alias("document"))

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        return shuffle_hash_join(rows, ids.select("doc_id"), ["doc_id"], "semi")

    result = filter_by_ids(retained_ids.filter("rows = 1"))
    if not (duplicate_ids := retained_ids.filter("rows > 1")).isEmpty():
        result = result.unionByName(
            filter_by_ids(duplicate_ids)
            .groupBy("doc_id")
            .agg(F.min("document").alias("document"))
        )
    return result.select("document.*")
