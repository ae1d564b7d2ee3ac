"""Product co-occurrence counts for market basket analysis. A basket is the set of distinct products in one order.

A basket of n products yields about n^2/2 pairs, so pairs are aggregated map-side before the shuffle, and
products below the minimum support are pruned before pairs are generated. A short order is collected into one
array. A long order is paired in blocks and never collected in a single task. Results are exact and cover both.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import skew_join, counted_lookup_join, lookup_join
from orderloom.session import get_shuffle_partitions
from orderloom.workspace import checkpoint_reliably, materialize_to_parquet

# Maximum number of lines for an order to be collected into a single array.
MAX_SHORT_ORDER_LINES = 500

# Target number of products per block when pairing a long basket.
BLOCK_PRODUCTS = 500


@dataclass(frozen=True)
class Baskets:
    """``count`` baskets stored as (``order_id``, ``product_id``) rows. Only ``short`` may contain duplicates."""

    short: DataFrame
    long: DataFrame | None
    count: int

    @classmethod
    def of(
        cls, lines: DataFrame, max_short_order_lines: int = MAX_SHORT_ORDER_LINES
    ) -> "Baskets":
        """Build baskets from order lines, dropping rows with a null order id or product id."""
        items = lines.select("order_id", "product_id").dropna()
        # Keep one row per long order, and group all short orders under a null id.
        group_key = F.when(
            F.col("count") > max_short_order_lines, F.col("order_id")
        ).alias("order_id")
        order_counts = checkpoint_reliably(
            items.groupBy("order_id").count().groupBy(group_key).count()
        )
        count, long_count = order_counts.agg(
            F.sum("count"), F.count("order_id")
        ).first()
        if not long_count:
            return cls(items, None, count or 0)
        long_orders = order_counts.select("order_id")
        long_items = materialize_to_parquet(
            counted_lookup_join(items, long_orders, ["order_id"], "semi").distinct(),
            "long-baskets",
        )
        return cls(
            counted_lookup_join(items, long_orders, ["order_id"], "anti"),
            long_items,
            count,
        )

    @cached_property
    def product_counts(self) -> DataFrame:
        """The number of ``baskets`` containing each ``product_id``."""
        items = (
            self.short.distinct()
            if self.long is None
            else self.short.distinct().unionByName(self.long)
        )
        return checkpoint_reliably(
            items.groupBy("product_id").agg(F.count("*").alias("baskets"))
        )

    def short_pairs(self) -> DataFrame:
        """Count the short ``baskets`` containing each pair ``product_a`` < ``product_b``."""
        pairs = _explode_pairs(_collect_product_lists(self.short, "order_id"))
        return materialize_to_parquet(
            pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")),
            "basket-counts",
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs ``product_a`` < ``product_b`` found in at least ``min_baskets``, with their ``baskets`` count."""
        pruned = self.without_rare_products(min_baskets)
        pairs = pruned.short_pairs()
        if pruned.long is not None:
            long_pairs = _pairs_in_long_baskets(pruned.long, pairs, min_baskets)
            pairs = pairs.unionByName(long_pairs.withColumn("baskets", F.lit(1)))
            pairs = pairs.groupBy("product_a", "product_b").agg(
                F.sum("baskets").alias("baskets")
            )
        return pairs.filter(F.col("baskets") >= min_baskets)

    def without_rare_products(self, min_baskets: int) -> "Baskets":
        """Drop products found in fewer than ``min_baskets`` baskets, since they cannot be part of a frequent pair."""
        frequent_products = self.product_counts.filter(
            F.col("baskets") >= min_baskets
        ).select("product_id")
        short_items, long_items = (
            (
                None
                if items is None
                else counted_lookup_join(
                    items, frequent_products, ["product_id"], "semi"
                )
            )
            for items in (self.short, self.long)
        )
        return replace(self, short=short_items, long=long_items)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``product_id`` and ``partner``, preserving the other columns."""
    other_cols = [
        name for name in pairs.columns if name not in ("product_a", "product_b")
    ]
    directions = (
        F.struct(
            F.col(product_col).alias("product_id"), F.col(partner_col).alias("partner")
        )
        for product_col, partner_col in (
            ("product_a", "product_b"),
            ("product_b", "product_a"),
        )
    )
    return pairs.select(F.inline(F.array(*directions)), *other_cols)


def _collect_product_lists(items: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's distinct products into a sorted ``products`` array.

    Rows are exploded into pairs after this shuffle, so an explicit partition count prevents AQE coalescing.
    """
    grouped = items.repartition(
        get_shuffle_partitions(items.sparkSession), *keys
    ).groupBy(*keys)
    return grouped.agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def _explode_pairs(product_lists: DataFrame) -> DataFrame:
    exploded = product_lists.select(
        "products", F.posexplode("products").alias("position", "product_a")
    )
    remaining_products = F.slice("products", F.col("position") + 2, F.size("products"))
    return exploded.select(
        "product_a", F.explode(remaining_products).alias("product_b")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(product_id, partner) AS product_a",
        "greatest(product_id, partner) AS product_b",
    )


def _pairs_in_long_baskets(
    long_items: DataFrame, short_pairs: DataFrame, min_baskets: int
) -> DataFrame:
    """Return one row per long basket and candidate pair that can still reach ``min_baskets``.

    A product in fewer long baskets than that needs support from a short basket too, so only its partners
    from short baskets are looked up. A single very large order therefore adds no new candidate pairs.
    """
    recurrence_flags = checkpoint_reliably(
        long_items.groupBy("product_id").agg(
            (F.count("*") >= min_baskets).alias("recurs")
        )
    )
    items = checkpoint_reliably(
        counted_lookup_join(long_items, recurrence_flags, ["product_id"])
    )
    recurring_pairs = _pairs_in_blocks(items.filter("recurs"))

    rare_items = items.filter(~F.col("recurs")).drop("recurs")
    if rare_items.isEmpty():
        return recurring_pairs
    candidates = skew_join(
        rare_items, symmetrize_pairs(short_pairs.drop("baskets")), ["product_id"]
    )
    matched = lookup_join(
        candidates,
        items.withColumnRenamed("product_id", "partner"),
        ["order_id", "partner"],
    )
    # A pair of two rare products matches in both directions; keep one to avoid double counting.
    return recurring_pairs.union(
        _canonicalize_pairs(
            matched.filter(F.col("recurs") | (F.col("product_id") < F.col("partner")))
        )
    )


def _pairs_in_blocks(items: DataFrame) -> DataFrame:
    """Generate each basket's pairs exactly once: within each block, and between each block and all later blocks."""
    block_counts = checkpoint_reliably(
        items.groupBy("order_id").agg(
            F.ceil(F.count("*") / BLOCK_PRODUCTS).alias("blocks")
        )
    )
    items = counted_lookup_join(items, block_counts, ["order_id"])
    items_with_block = items.withColumn(
        "block", F.pmod(F.xxhash64("product_id"), "blocks")
    )
    blocks = checkpoint_reliably(
        _collect_product_lists(items_with_block, "order_id", "blocks", "block")
    )

    later_block = F.explode(
        F.when(
            F.col("block") + 1 < F.col("blocks"),
            F.sequence(F.col("block") + 1, F.col("blocks") - 1),
        )
    )
    partner_blocks = blocks.select(
        "order_id", F.col("block").alias("later"), F.col("products").alias("partners")
    )
    block_pairs = blocks.withColumn("later", later_block).join(
        partner_blocks, ["order_id", "later"]
    )
    block_pairs = block_pairs.repartition(
        get_shuffle_partitions(items.sparkSession), "order_id", "block", "later"
    )
    cross_block = block_pairs.select(
        F.explode("products").alias("product_id"), "partners"
    )
    return _explode_pairs(blocks).union(
        _canonicalize_pairs(
            cross_block.select("product_id", F.explode("partners").alias("partner"))
        )
    )
