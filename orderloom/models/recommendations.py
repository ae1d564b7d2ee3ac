"""Product recommendations from association rules of the form "customers who bought X also bought Y"."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.baskets import Baskets, symmetrize_pairs
from orderloom.operators.running import add_window_columns
from orderloom.operators.skew import counted_lookup_join, find_skewed_keys, lookup_join
from orderloom.session import get_shuffle_partitions
from orderloom.workspace import checkpoint_reliably

# Confidences are scaled to whole numbers, so sums are order-independent and ties are deterministic.
SCORE_SCALE = 1e9


def get_distinct_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per ``customer_id`` and purchased ``product_id``."""
    buyers = orders.select("order_id", "customer_id").dropna()
    (skewed_order_ids,) = find_skewed_keys(["order_id"], buyers)
    products = lines.select("order_id", "product_id").dropna().distinct()
    return (
        lookup_join(buyers.distinct(), products, ["order_id"], heavy=skewed_order_ids)
        .drop("order_id")
        .distinct()
    )


def mine_association_rules(
    purchases: DataFrame, min_buyers: int = 3, min_gain: float = 0.1
) -> DataFrame:
    """Mine ``product_id`` -> ``partner`` rules. ``confidence`` is the share of the product's buyers who bought both.

    A rule needs at least ``min_buyers`` buyers of both, and a confidence at least ``min_gain`` above the partner's
    share of all customers. Counts are exact, and each customer's purchase history is treated as one basket.
    """
    baskets = Baskets.of(purchases.withColumnRenamed("customer_id", "order_id"))
    buyer_counts = baskets.product_counts
    pairs = symmetrize_pairs(baskets.frequent_pairs(min_buyers))
    pairs = counted_lookup_join(
        pairs, buyer_counts.toDF("product_id", "buyers"), ["product_id"]
    )
    pairs = counted_lookup_join(
        pairs, buyer_counts.toDF("partner", "partner_buyers"), ["partner"]
    )
    confidence = F.col("baskets") / F.col("buyers")
    rules = pairs.filter(
        confidence - F.col("partner_buyers") / baskets.count >= min_gain
    )
    return rules.select("product_id", "partner", confidence.alias("confidence"))


def recommend(purchases: DataFrame, rules: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` products among those bought only by others, with ``rank`` starting at 1.

    A product's score is the summed confidence of the rules that lead to it from the customer's purchases. Ties,
    including between products with no rule, are broken by buyer count. This is equivalent to ranking the whole
    catalogue, since a customer with n purchases needs at most the top n + ``count`` best sellers as fallbacks.
    """
    scores = (
        counted_lookup_join(
            _build_lookup_keys(purchases),
            checkpoint_reliably(_build_candidates(purchases, rules, count)),
            ["by_product", "cue"],
        )
        .groupBy("customer_id", F.col("partner").alias("product_id"), "sales_rank")
        .agg(F.sum("points").alias("points"), F.bool_or("owned").alias("owned"))
        .filter(~F.col("owned"))
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("points"), "sales_rank")
    )
    return scores.select("customer_id", rank.alias("rank"), "product_id").filter(
        F.col("rank") <= count
    )


def _build_lookup_keys(purchases: DataFrame) -> DataFrame:
    """Emit two join keys per purchase: its product id and its row number within the customer's purchases.

    A customer has at most one purchase per catalogue product. Keys fan out into candidates only after this
    shuffle, and if the candidates are broadcast, each customer is scored and ranked without another shuffle.
    """
    by_customer = purchases.repartition(
        get_shuffle_partitions(purchases.sparkSession), "customer_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("product_id")
    )
    join_keys = F.array(
        _lookup_key(F.col("product_id"), by_product=True),
        _lookup_key(F.col("number"), by_product=False),
    )
    return by_customer.withColumn("number", row_number).select(
        "customer_id", F.inline(join_keys)
    )


def _build_candidates(purchases: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """Build the candidates for each join key: a ``partner`` with its ``sales_rank``, ``points`` and ``owned`` flag.

    A product key maps to its rules' partners and to the product itself, flagged as owned. Row number 1 maps
    to the top ``count`` + 1 best sellers, and each later row number to the next best seller.
    """
    buyer_counts = purchases.groupBy("product_id").agg(
        (-F.count("*")).alias("most_first"), F.lit(1).alias("one")
    )
    ranked = add_window_columns(
        buyer_counts, [], ["most_first", "product_id"], sums=["one"]
    )
    best_sellers = checkpoint_reliably(
        ranked.select("product_id", "running_one").toDF("partner", "sales_rank")
    )

    def to_candidates(
        df: DataFrame, join_key: Column, points: Column, owned: bool
    ) -> DataFrame:
        candidates = df.withColumns(
            {"key": join_key, "points": points, "owned": F.lit(owned)}
        )
        return candidates.select("key.*", "partner", "sales_rank", "points", "owned")

    rules_with_rank = counted_lookup_join(rules, best_sellers, ["partner"])
    min_purchases = F.greatest(F.col("sales_rank") - count, F.lit(1))
    return (
        to_candidates(
            rules_with_rank,
            _lookup_key(F.col("product_id"), by_product=True),
            F.rint(F.col("confidence") * SCORE_SCALE),
            owned=False,
        )
        .union(
            to_candidates(
                best_sellers,
                _lookup_key(F.col("partner"), by_product=True),
                F.lit(0.0),
                owned=True,
            )
        )
        .union(
            to_candidates(
                best_sellers,
                _lookup_key(min_purchases, by_product=False),
                F.lit(0.0),
                owned=False,
            )
        )
    )


def _lookup_key(value: Column, by_product: bool) -> Column:
    return F.struct(
        F.lit(by_product).alias("by_product"), value.cast("long").alias("cue")
    )
