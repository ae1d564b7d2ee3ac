"""Product reports: revenue rankings, price analysis and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import rounded_total, sum_ticks, to_ticks
from orderloom.operators.baskets import Baskets, symmetrize_pairs
from orderloom.operators.graph import Graph, degrees, pagerank
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.order_join import aggregate_order_lines
from orderloom.operators.running import add_window_columns
from orderloom.operators.skew import counted_lookup_join
from orderloom.reports.quality import is_line_total_consistent


def get_top_products_per_city(
    lines: DataFrame, orders: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each city, breaking ties by the smallest product ID."""
    partial_totals = aggregate_order_lines(
        lines.filter(F.col("product_id").isNotNull()), orders, ["city"], ["product_id"]
    )
    totals = partial_totals.groupBy("city", "product_id").agg(
        rounded_total(F.sum("ticks")).alias("revenue"),
        F.sum("line_count").alias("line_count"),
    )
    # Spark applies the rank limit per partition before the shuffle, so each city's task processes few rows.
    rank = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("revenue"), "product_id")
    )
    return totals.select(
        "city", rank.alias("rank"), "product_id", "revenue", "line_count"
    ).filter(F.col("rank") <= top_n)


def classify_by_revenue(
    lines: DataFrame, a_threshold: float = 0.8, b_threshold: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and add their cumulative revenue share and ABC class.

    A product is in class A or B if the combined share of all higher-ranked products is below that
    class's threshold.
    """
    products = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(rounded_total(sum_ticks(F.col("total_price"))).alias("revenue"))
        .filter(F.col("revenue") > 0)
        .withColumns(
            {
                "highest_first": -F.col("revenue"),
                "ticks": to_ticks(F.col("revenue")),
                "one": F.lit(1),
            }
        )
    )
    ranked = add_window_columns(
        products, [], ["highest_first", "product_id"], sums=["ticks", "one"]
    )
    preceding_share = (F.col("running_ticks") - F.col("ticks")) / F.col("total_ticks")
    return ranked.select(
        "product_id",
        "revenue",
        F.col("running_one").alias("rank"),
        (F.col("running_ticks") / F.col("total_ticks")).alias("cumulative_share"),
        F.when(preceding_share < a_threshold, "A")
        .when(preceding_share < b_threshold, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build each product's price history as runs of successive billed days with the same price.

    The daily price is the most frequent positive unit price, with ties broken by the lowest price. Windows
    run over these daily prices, so even a best seller's partition has at most one row per day.
    """
    billed_lines = lines.filter(
        F.col("product_id").isNotNull()
        & F.col("bill_date").isNotNull()
        & (F.col("unit_price") > 0)
    )
    daily_prices = (
        billed_lines.groupBy("product_id", "bill_date", "unit_price")
        .count()
        .groupBy("product_id", "bill_date")
        .agg(
            F.min(F.struct(-F.col("count"), "unit_price"))["unit_price"].alias(
                "unit_price"
            )
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("bill_date")
    price_changed = (
        ~F.lag("unit_price").over(product_window).eqNullSafe(F.col("unit_price"))
    )
    return (
        daily_prices.withColumn("changed_on", F.when(price_changed, F.col("bill_date")))
        .withColumn("first_day", F.max("changed_on").over(product_window))
        .groupBy("product_id", "first_day")
        .agg(
            F.max("bill_date").alias("last_day"),
            F.max("unit_price").alias("unit_price"),
            F.count("*").alias("billed_days"),
        )
    )


def estimate_price_elasticity(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(unit price) per product, using lines with consistent totals.

    A product needs at least ``min_lines`` valid lines and two distinct prices. The fit merges partial
    moments, so it takes a single aggregation regardless of how many lines a product has.
    """
    is_valid = (
        F.col("product_id").isNotNull()
        & (F.col("unit_price") > 0)
        & (F.col("num_units") > 0)
        & is_line_total_consistent()
    )
    return (
        lines.filter(is_valid)
        .withColumns(
            {"log_units": F.log("num_units"), "log_price": F.log("unit_price")}
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.round(F.regr_slope("log_units", "log_price"), 6).alias("elasticity"),
            F.round(F.regr_intercept("log_units", "log_price"), 6).alias("intercept"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
        .filter((F.col("line_count") >= min_lines) & F.col("price_varies"))
        .drop("price_varies")
    )


def find_frequent_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets and compute their lift."""
    pairs = baskets.frequent_pairs(min_baskets)
    counts = baskets.product_counts
    for side in ("a", "b"):
        pairs = counted_lookup_join(
            pairs,
            counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    lift = (
        F.col("baskets")
        * float(baskets.count)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))


def compute_centrality(
    baskets: Baskets, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute degree and PageRank for products in the co-purchase graph, weighting edges by shared basket count."""
    edges = symmetrize_pairs(baskets.short_pairs()).toDF("node", "neighbour", "weight")
    cliques = (
        None
        if baskets.long is None
        else baskets.long.select("order_id", "product_id").toDF("clique", "node")
    )
    graph = Graph(edges, cliques)
    return (
        degrees(graph)
        .join(pagerank(graph, steps, damping), "node")
        .withColumnRenamed("node", "product_id")
    )


def find_bundle_candidates(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` baskets and at least a ``min_support`` fraction of all baskets.
    """
    baskets = Baskets.of(lines)
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    return find_frequent_itemsets(
        lines, baskets.frequent_pairs(min_count), min_count
    ).select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("products"),
        F.size("products").alias("set_size"),
        "baskets",
    )
