"""Shipping delay and backlog reports for order lines."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import rounded_total
from orderloom.operators.order_join import aggregate_order_lines
from orderloom.operators.quantiles import quantile_from_running_counts

# A line is late if it ships more than this many days after its order date.
LATE_AFTER_DAYS = 7


def compute_delays_by_state(
    lines: DataFrame, orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return each state's mean, exact median and 95th percentile delay in days, and its share of late lines.

    All statistics are computed from a histogram with one row per state and delay.
    """
    joined = aggregate_order_lines(
        lines.filter(F.col("ship_date").isNotNull()),
        orders.filter(F.col("order_date").isNotNull()),
        by_order=["state", "order_date"],
        by_line=["ship_date"],
        sums={},
    )
    histogram = joined.groupBy(
        "state", F.datediff("ship_date", "order_date").alias("delay")
    ).agg(F.sum("line_count").alias("lines"))
    state_window = Window.partitionBy("state")
    late_lines = F.when(F.col("delay") > late_after_days, F.col("lines")).otherwise(0)
    return (
        histogram.withColumn(
            "so_far", F.sum("lines").over(state_window.orderBy("delay"))
        )
        .withColumn("all", F.sum("lines").over(state_window))
        .groupBy("state")
        .agg(
            F.sum("lines").alias("line_count"),
            (
                F.sum(F.col("delay").cast("double") * F.col("lines")) / F.sum("lines")
            ).alias("mean_days"),
            quantile_from_running_counts(
                "delay", "so_far", "all", Fraction(1, 2)
            ).alias("median_days"),
            quantile_from_running_counts(
                "delay", "so_far", "all", Fraction(95, 100)
            ).alias("p95_days"),
            (F.sum(late_lines) / F.sum("lines")).alias("late_share"),
        )
    )


def compute_daily_backlog(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the count and value of ordered but unshipped lines for each day from the first to the last order.

    Instead of exploding each line into one row per open day, this emits one event when it enters the backlog
    and one when it ships. A running sum over the net deltas, one row per calendar day, gives the backlog.
    """
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    joined = aggregate_order_lines(
        lines, dated_orders, by_order=["order_date"], by_line=["ship_date"]
    )
    close_date = F.when(
        F.col("ship_date").isNotNull(), F.greatest("order_date", "ship_date")
    )
    events = F.array(
        F.struct(F.col("order_date").alias("moved_on"), F.lit(1).alias("sign")),
        F.struct(close_date.alias("moved_on"), F.lit(-1).alias("sign")),
    )
    daily_deltas = (
        joined.select(F.inline(events), "line_count", "ticks")
        .filter(F.col("moved_on").isNotNull())
        .groupBy("moved_on")
        .agg(
            F.sum(F.col("sign") * F.col("line_count")).alias("line_count"),
            F.sum(F.col("sign") * F.col("ticks")).alias("ticks"),
            F.max(F.when(F.col("sign") == 1, F.col("moved_on"))).alias("order_date"),
        )
    )
    date_window = Window.orderBy("moved_on")
    last_order_date = F.max("order_date").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    backlog_intervals = daily_deltas.select(
        "moved_on",
        F.least(F.lead("moved_on").over(date_window) - 1, last_order_date).alias(
            "holds_until"
        ),
        F.sum("line_count").over(date_window).alias("open_lines"),
        rounded_total(F.sum("ticks").over(date_window)).alias("open_value"),
    )
    return backlog_intervals.filter(F.col("moved_on") <= F.col("holds_until")).select(
        F.explode(F.sequence("moved_on", "holds_until")).alias("day"),
        "open_lines",
        "open_value",
    )


def count_lines_per_ship_day(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Count the lines shipped on each day of the month listed in the ``value`` column of ``days``."""
    counts = lines.groupBy(F.dayofmonth("ship_date").alias("value")).agg(
        F.count("*").alias("line_count")
    )
    return days.join(counts, "value", "left").fillna({"line_count": 0})
