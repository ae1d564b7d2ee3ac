"""Approximate distinct counts and percentiles using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index, month_start
from orderloom.functions.pricing import CURRENT_TARIFF, Tariff
from orderloom.reports.customers import filter_customer_orders

# A HyperLogLog sketch of 2^14 buckets takes at most 16 kB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_city_reach(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the exact line count and approximate distinct customer and product counts per city.

    Each table is scanned once and pre-aggregated to a count and a sketch per order before a single join.
    This avoids customer-by-product fan-out and bounds even the largest order to the size of a sketch.
    """
    line_stats = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), _build_hll_sketch("product_id").alias("products")
    )
    grouped_orders = orders.groupBy("order_id", "city")
    order_stats = grouped_orders.agg(
        F.count("*").alias("copies"), _build_hll_sketch("customer_id").alias("buyers")
    )
    return (
        line_stats.join(order_stats, "order_id")
        .groupBy("city")
        .agg(
            F.sum(F.col("lines") * F.col("copies")).alias("line_count"),
            _estimate_distinct_count(F.hll_union_agg("buyers")).alias("customers"),
            _estimate_distinct_count(F.hll_union_agg("products")).alias("products"),
        )
    )


def estimate_bill_percentiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
    tariff: Tariff = CURRENT_TARIFF,
) -> DataFrame:
    """Estimate bill percentiles per billing month.

    Each estimate is an actual bill whose relative rank is within ``rank_error`` of the requested percentile.
    """
    bills = lines.filter(F.col("total_price").isNotNull()).select(
        month_start("bill_date").alias("bill_month"),
        tariff.bill(F.col("total_price")).alias("bill"),
    )
    estimates = F.percentile_approx(
        "bill", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    monthly_stats = bills.groupBy("bill_month").agg(
        F.count("*").alias("line_count"), estimates.alias("found")
    )
    return monthly_stats.select(
        "bill_month",
        "line_count",
        *(F.col("found")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customer IDs per state and order month."""
    grouped_orders = filter_customer_orders(orders).groupBy(
        "state", month_start("order_date").alias("order_month")
    )
    return grouped_orders.agg(_build_hll_sketch("customer_id").alias("sketch"))


def estimate_trailing_year_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per state from the monthly sketches."""
    trailing_year_window = (
        Window.partitionBy("state")
        .orderBy(month_index("order_month"))
        .rangeBetween(-11, 0)
    )
    return sketches.withColumn(
        "year_sketch", F.hll_union_agg("sketch").over(trailing_year_window)
    ).select(
        "state",
        "order_month",
        _estimate_distinct_count(F.col("sketch")).alias("month_customers"),
        _estimate_distinct_count(F.col("year_sketch")).alias("year_customers"),
    )


def _build_hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count deterministically, regardless of input order and partitioning.

    An unmerged sketch uses an estimator that depends on insertion order. A self-union discards that state.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
