"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and in practice the number of iterations is logarithmic in the graph diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import (
    SkewedKeys,
    get_skew_threshold,
    lookup_join,
    allocate_salt_buckets,
)
from orderloom.session import SKEWED_KEY_ROWS
from orderloom.workspace import checkpoint_reliably


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``raw_edges`` has two columns of node ids. Edge direction, duplicates and self-loops are ignored.
    """
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = checkpoint_reliably(edges.filter(F.col("high") != F.col("low")).distinct())
    num_edges = edges.count()
    stats = initial_stats = _NodeStats(edges, num_edges)
    if stats.form_stars:
        return edges.toDF("node", "root")

    # A node whose only edge is to a smaller neighbour inherits that neighbour's root. Most nodes are such
    # leaves, especially around hubs, so exclude them from the iterations.
    leaves = (
        initial_stats.table.filter("as_high = 1 AND as_low = 0")
        .select("node", "lowest")
        .toDF("high", "low")
    )
    edges = lookup_join(
        edges, leaves.select("high"), ["high"], "anti", initial_stats.heavy_high
    )
    while not stats.form_stars:
        edges = checkpoint_reliably(
            _small_star(_large_star(edges, stats), stats.heavy_high)
        )
        stats = _NodeStats(edges, num_edges)
    leaf_roots = lookup_join(
        leaves, edges.toDF("low", "root"), ["low"], "left", initial_stats.heavy_low
    )
    return checkpoint_reliably(
        edges.union(leaf_roots.select("high", F.coalesce("root", "low"))).toDF(
            "node", "root"
        )
    )


class _NodeStats:
    """Per-node degrees and ``lowest`` smaller neighbour, used to detect convergence and skewed keys.

    The number of hubs is bounded by the shuffle partition count, since each has a minimum share of ``size`` edges.
    """

    def __init__(self, edges: DataFrame, size: int) -> None:
        spark = edges.sparkSession
        is_high = F.col("node") != F.col("low")
        edges_by_node = edges.select(
            F.explode(F.array("high", "low")).alias("node"), "low"
        ).groupBy("node")
        degrees = F.count_if(is_high).alias("as_high"), F.count_if(~is_high).alias(
            "as_low"
        )
        self.table = checkpoint_reliably(
            edges_by_node.agg(
                *degrees, F.min(F.when(is_high, F.col("low"))).alias("lowest")
            )
        )

        min_hub_degree = max(
            SKEWED_KEY_ROWS.of(spark), get_skew_threshold(spark) * size
        )
        hub_struct = F.struct(F.xxhash64("node").alias("hash"), "as_high", "as_low")
        num_unconverged, hubs = self.table.agg(
            F.count_if(F.col("as_high") + F.sign("as_low") > 1),
            F.collect_list(
                F.when(F.greatest("as_high", "as_low") >= min_hub_degree, hub_struct)
            ),
        ).first()
        self.form_stars = not num_unconverged
        self.heavy_high, self.heavy_low = (
            allocate_salt_buckets(
                spark,
                {
                    hub.hash: hub[degree_col] / size
                    for hub in hubs
                    if hub[degree_col] >= min_hub_degree
                },
            )
            for degree_col in ("as_high", "as_low")
        )


def _large_star(edges: DataFrame, stats: _NodeStats) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. Only ``low`` endpoints change."""
    min_neighbours = stats.table.select(F.col("node").alias("low"), "lowest").dropna()
    joined = lookup_join(edges, min_neighbours, ["low"], "left", stats.heavy_low)
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, skewed_keys: SkewedKeys) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") != F.col("lowest"), F.col("low")).otherwise(
        F.col("high")
    )
    return (
        lookup_join(edges, min_neighbours, ["high"], "inner", skewed_keys)
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )
