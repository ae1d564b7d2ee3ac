"""Level-wise frequent itemset mining, extending itemsets by one product at a time.

Each basket is projected to a ``prefix``, a frequent itemset it contains, and a ``tail``, its products with
larger ids that can still extend that itemset. Tails shrink at every level and duplicate rows are merged into
one with a ``weight``, so the data shrinks quickly and no task has to hold all the baskets of one product.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import counted_lookup_join, lookup_join
from orderloom.session import BROADCAST_ROWS
from orderloom.workspace import checkpoint_reliably, materialize_to_parquet


def find_frequent_itemsets(
    lines: DataFrame, frequent_pairs: DataFrame, min_baskets: int
) -> DataFrame:
    """Return itemsets of size two or more in at least ``min_baskets`` baskets, as sorted ``products`` and ``baskets``.

    ``frequent_pairs`` must be the result of :meth:`Baskets.frequent_pairs` for the same threshold.
    """
    level = checkpoint_reliably(
        frequent_pairs.selectExpr(
            "array(product_a) AS prefix", "product_b AS last", "baskets"
        )
    )
    levels = [level]
    projected = _prune_baskets(lines, level)
    while num_itemsets := level.count():
        projected = materialize_to_parquet(
            _filter_frequent_extensions(
                _extend_prefixes(projected), level, num_itemsets
            ),
            "projected-baskets",
        )
        support_counts = (
            _extend_prefixes(projected)
            .select("prefix", F.explode("tail").alias("last"), "weight")
            .groupBy("prefix", "last")
            .agg(F.sum("weight").alias("baskets"))
        )
        level = checkpoint_reliably(
            support_counts.filter(F.col("baskets") >= min_baskets)
        )
        levels.append(level)
    return reduce(DataFrame.union, levels).select(
        F.array_append("prefix", F.col("last")).alias("products"), "baskets"
    )


def _prune_baskets(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Restrict baskets to products in frequent pairs, which bounds basket length regardless of order size."""
    paired_products = pairs.select(
        F.explode(F.array_append("prefix", F.col("last"))).alias("product_id")
    ).distinct()
    items = counted_lookup_join(
        lines.select("order_id", "product_id").dropna(),
        paired_products,
        ["product_id"],
        "semi",
    )
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("tail")
    )
    weighted_baskets = (
        baskets.filter(F.size("tail") >= 3)
        .groupBy("tail")
        .agg(F.count("*").alias("weight"))
    )
    return materialize_to_parquet(weighted_baskets, "projected-baskets").withColumn(
        "prefix", F.array().cast("array<bigint>")
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit one row per tail product, appending it to the prefix and keeping the products after it as the new tail."""
    return projected.select(
        "*", F.posexplode("tail").alias("position", "product")
    ).select(
        F.array_append("prefix", F.col("product")).alias("prefix"),
        F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail"),
        "weight",
    )


def _filter_frequent_extensions(
    projected: DataFrame, level: DataFrame, num_itemsets: int
) -> DataFrame:
    """Keep tail products that extend the prefix to an itemset in ``level``. Drop rows left with fewer than two."""
    projected = projected.filter(F.size("tail") >= 2)
    extensions = level.groupBy("prefix").agg(F.collect_list("last").alias("extensions"))
    if num_itemsets <= BROADCAST_ROWS.of(level.sparkSession):
        with_extensions = projected.join(F.broadcast(extensions), "prefix")
    else:
        with_extensions = lookup_join(projected, extensions, ["prefix"])
    return (
        with_extensions.select(
            "prefix", F.array_intersect("tail", "extensions").alias("tail"), "weight"
        )
        .filter(F.size("tail") >= 2)
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )
