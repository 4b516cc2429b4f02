"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.operators.joins import prepare_skew_join_lookup
from rackledger.operators.reshape import explode_rows
from rackledger.sources.workspace import materialize


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest seeded hash among itself and its neighbours."""

    def rank_endpoint(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("leader"),
        )

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b"))
    candidates = edges.select(
        explode_rows(
            {"node": F.col(endpoint), "candidate": min_endpoint} for endpoint in "ab"
        )
    )
    return prepare_skew_join_lookup(
        candidates.groupBy("node").agg(F.min("candidate")["leader"].alias("leader")),
        "node",
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = (
            edges.join(leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _normalize_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with a representative of its ``component``, ignoring self-loops.

    Each iteration merges nodes into a neighbour, leaving at most three quarters of them on average. The iteration
    count is therefore logarithmic in component size regardless of diameter, and the graph shrinks each time.
    Neighbours of high-degree nodes are only aggregated, never collected into a list.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    labels = edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels
