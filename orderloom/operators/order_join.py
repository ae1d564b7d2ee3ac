"""Join order lines to their orders.

Neither table enforces key constraints. Inner join semantics apply: null and unmatched order ids are dropped
and every matching (line, order) pair counts, so an order that was loaded twice counts its lines twice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_ticks
from orderloom.operators.skew import skew_join


def join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join lines to orders, keeping all columns. Select only the required columns on both sides first."""
    return skew_join(lines, orders, ["order_id"])


def count_copies(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count order rows as ``copies``, grouped by non-null order id and ``columns``."""
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", *columns)
        .agg(F.count("*").alias("copies"))
    )


def aggregate_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    by_order: Sequence[str] = (),
    by_line: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute per-order totals over the join of lines and orders, without materializing the row-level join.

    Returns one row per ``order_id``, ``by_order`` columns of the order and ``by_line`` columns of the
    line. ``line_count`` is the number of joined rows that the row represents. ``sums`` maps names to additive
    aggregates over the lines; the default is ``ticks``, the sum of line prices with nulls treated as 0.

    Both sides are pre-aggregated before the shuffle, so an order with a million lines and a
    thousand duplicates contributes a few rows to the join instead of fanning out to a billion.
    """
    return aggregate_weighted_lines(
        lines, count_copies(orders, by_order), by_line, sums
    )


def aggregate_weighted_lines(
    lines: DataFrame,
    order_counts: DataFrame,
    by_line: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like :func:`aggregate_order_lines`, but with precomputed ``copies``. Negative copies subtract from the totals."""
    if sums is None:
        sums = {"ticks": sum_ticks(F.col("total_price"))}
    sums = {"line_count": F.count("*"), **sums}
    return (
        lines.groupBy("order_id", *by_line)
        .agg(*(agg_expr.alias(name) for name, agg_expr in sums.items()))
        .join(order_counts, "order_id")
        .withColumns({name: F.col(name) * F.col("copies") for name in sums})
        .drop("copies")
    )
