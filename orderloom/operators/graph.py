"""Degrees and PageRank of an undirected weighted graph, part of which may be given as cliques.

A clique connects every pair of its members with weight 1. It is processed as n membership rows and never
expanded into n^2 edges, which keeps one very large clique from dominating the computation.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import (
    skew_join,
    counted_lookup_join,
    merge_skewed_keys,
    find_skewed_keys,
    lookup_join,
)
from orderloom.session import BROADCAST_ROWS, get_shuffle_partitions
from orderloom.workspace import checkpoint_reliably, materialize_to_parquet

_MIN_LINKS_PER_TASK = 100_000


@dataclass(frozen=True)
class Graph:
    """``links`` is an edge list of ``node``, ``neighbour`` and ``weight``, with each edge stored once per direction.

    ``cliques`` has one row per ``clique`` and member ``node``.
    """

    links: DataFrame
    cliques: DataFrame | None = None


def degrees(graph: Graph) -> DataFrame:
    """Count the distinct ``neighbours`` of each non-isolated ``node``."""
    if graph.cliques is None:
        return graph.links.groupBy("node").agg(F.count("*").alias("neighbours"))

    # Start from the size of a node's largest clique, without expanding it, and add any new neighbours from its
    # edges and other cliques. Those sets are unioned as bitmaps, with one row per 64-bit word.
    node_bitmaps = _build_node_bitmaps(graph)
    members = counted_lookup_join(graph.cliques, node_bitmaps, ["node"])
    clique_bitmaps = materialize_to_parquet(
        members.groupBy("clique", "word").agg(F.bit_or("bits").alias("bits")),
        "clique-bitmaps",
    )
    largest_cliques = (
        _with_clique_sizes(graph.cliques)
        .groupBy("node")
        .agg(F.max(F.struct("size", "clique")).alias("largest"))
    )
    largest_cliques = materialize_to_parquet(
        largest_cliques.select("node", "largest.*"), "largest-cliques"
    )

    other_cliques = graph.cliques.join(largest_cliques, ["node", "clique"], "anti")
    other_cliques = checkpoint_reliably(
        other_cliques.repartition(
            get_shuffle_partitions(other_cliques.sparkSession), "node"
        )
    )
    edge_bitmaps = counted_lookup_join(
        graph.links, node_bitmaps.withColumnRenamed("node", "neighbour"), ["neighbour"]
    )
    adjacency = (
        node_bitmaps.union(edge_bitmaps.select(node_bitmaps.columns))
        .union(
            skew_join(other_cliques, clique_bitmaps, ["clique"]).select(
                node_bitmaps.columns
            )
        )
        .groupBy("node", "word")
        .agg(F.bit_or("bits").alias("reached"))
    )
    adjacency = checkpoint_reliably(
        counted_lookup_join(adjacency, largest_cliques, ["node"], "left")
    )
    bits_outside_largest = F.col("reached").bitwiseAND(
        F.bitwise_not(F.zeroifnull("bits"))
    )
    return (
        lookup_join(adjacency, clique_bitmaps, ["clique", "word"], "left")
        .groupBy("node")
        .agg(
            (
                F.zeroifnull(F.max("size"))
                + F.sum(F.bit_count(bits_outside_largest))
                - 1
            ).alias("neighbours")
        )
        .filter(F.col("neighbours") > 0)
    )


def pagerank(graph: Graph, num_iterations: int, damping: float) -> DataFrame:
    """Return each non-isolated ``node`` with its ``score`` after exactly ``num_iterations`` from uniform scores."""
    weighted_degrees = checkpoint_reliably(_weighted_degrees(graph))
    num_nodes = max(weighted_degrees.count(), 1)
    scores = weighted_degrees.withColumn("score", F.lit(1 / num_nodes))
    contribution = (F.col("score") / F.col("strength")).alias("share")
    score = ((1 - damping) / num_nodes + damping * F.sum("received")).alias("score")
    # Edges are symmetric, so the incoming weight is also the node's weighted degree for the next iteration.
    strength = F.sum("weight").alias("strength")
    with _message_passing(
        graph, broadcast=num_nodes <= BROADCAST_ROWS.of(scores.sparkSession)
    ) as propagate:
        for _ in range(num_iterations):
            scores = checkpoint_reliably(
                propagate(scores.select("node", contribution))
                .groupBy("node")
                .agg(strength, score)
            )
    return scores.select("node", "score")


def _build_node_bitmaps(graph: Graph) -> DataFrame:
    """Assign each ``node`` a bitmap position: a ``word`` index and a single-bit mask in ``bits``."""
    nodes = graph.links.select("node").union(graph.cliques.select("node")).distinct()
    indexed = materialize_to_parquet(
        nodes.withColumn("number", F.monotonically_increasing_id()), "node-numbers"
    )
    return indexed.selectExpr(
        "node", "number div 64 AS word", "shiftleft(1L, int(number % 64)) AS bits"
    )


def _with_clique_sizes(cliques: DataFrame) -> DataFrame:
    return lookup_join(
        cliques, cliques.groupBy("clique").agg(F.count("*").alias("size")), ["clique"]
    )


def _weighted_degrees(graph: Graph) -> DataFrame:
    """Return the total edge weight of each non-isolated node."""
    weights = graph.links.select("node", "weight")
    if graph.cliques is not None:
        weights = weights.union(
            _with_clique_sizes(graph.cliques).select("node", F.col("size") - 1)
        )
    return (
        weights.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .filter(F.col("strength") > 0)
    )


@contextmanager
def _message_passing(
    graph: Graph, broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends each node's ``share`` along its edges, returning ``node``, ``weight`` and ``received``.

    If there are few enough nodes to ``broadcast``, the same limit bounds every degree. Edges are then partitioned by
    destination and cached, so iterations sum them without a shuffle. Otherwise skewed nodes are detected once up front.
    """
    edges, skewed_nodes = graph.links, {}
    if broadcast:
        num_partitions = min(
            edges.count() // _MIN_LINKS_PER_TASK + 1,
            get_shuffle_partitions(edges.sparkSession),
        )
        edges = edges.repartition(num_partitions, "neighbour")
    else:
        tables = (df for df in (edges, graph.cliques) if df is not None)
        skewed_nodes = merge_skewed_keys(*find_skewed_keys(["node"], *tables))
    skewed_cliques = (
        {} if graph.cliques is None else find_skewed_keys(["clique"], graph.cliques)[0]
    )

    def propagate(contributions: DataFrame) -> DataFrame:
        contributions = F.broadcast(contributions) if broadcast else contributions
        edge_messages = lookup_join(
            edges, contributions, ["node"], heavy=skewed_nodes
        ).select(
            F.col("neighbour").alias("node"),
            "weight",
            (F.col("weight") * F.col("share")).alias("received"),
        )
        if graph.cliques is None:
            return edge_messages
        members = lookup_join(
            graph.cliques, contributions, ["node"], heavy=skewed_nodes
        )
        clique_totals = members.groupBy("clique").agg(
            (F.count("*") - 1).alias("weight"), F.sum("share").alias("pool")
        )
        members_with_totals = lookup_join(
            members, clique_totals, ["clique"], heavy=skewed_cliques
        )
        return edge_messages.union(
            members_with_totals.select("node", "weight", F.col("pool") - F.col("share"))
        )

    edges.persist()
    try:
        yield propagate
    finally:
        edges.unpersist()
