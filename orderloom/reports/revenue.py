"""Revenue reports by location and time period.

Revenue is the lines' ``total_price``, counted once per matching order row. Cities and states are
compared without normalization unless a report says otherwise, and null forms its own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index, month_start
from orderloom.functions.money import (
    TICKS_PER_UNIT,
    from_ticks,
    round_half_away,
    round_to_cents,
    rounded_total,
    sum_ticks,
    to_ticks,
)
from orderloom.functions.text import normalize_spaces
from orderloom.operators.order_join import aggregate_order_lines
from orderloom.reports.pricing import SHIP_DAYS, UNIT_LIMIT, is_bulk, ships_on
from orderloom.sources.catalog import query_views

PAYMENT_TYPES = ("card", "debit", "wallet", "transfer")

# Pre-aggregate both sides per order so that large or heavily duplicated orders cannot cause a join explosion.
_CITY_REVENUE_SQL = f"""
    WITH order_totals AS (
        SELECT order_id, SUM(price_ticks) AS ticks FROM revenue_lines GROUP BY order_id
    ), order_cities AS (
        SELECT order_id, city, COUNT(*) AS copies FROM revenue_orders GROUP BY order_id, city
    )
    SELECT city AS City, ROUND(SUM(ticks * copies) / {TICKS_PER_UNIT}, 2) AS TotalPrice
    FROM order_totals JOIN order_cities USING (order_id)
    GROUP BY city
"""


def sum_by_city(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``TotalPrice`` per ``City``, rounded to cents after summing; null if no line has a price.

    The inputs remain registered as the temporary views ``revenue_lines`` and ``revenue_orders``.
    """
    return query_views(
        lines.sparkSession,
        _CITY_REVENUE_SQL,
        revenue_lines=lines.withColumn("price_ticks", to_ticks(F.col("total_price"))),
        revenue_orders=orders.select("order_id", "city"),
    )


def sum_filtered_by_city(
    lines: DataFrame,
    orders: DataFrame,
    unit_limit: int = UNIT_LIMIT,
    ship_days: Sequence[int] = SHIP_DAYS,
) -> DataFrame:
    """Return ``TotalPrice`` per ``City`` for lines with more than ``unit_limit`` units shipped on ``ship_days``.

    Each price is rounded to cents before summing, to match the price sheet.
    """
    filtered_lines = lines.filter(is_bulk(unit_limit) & ships_on(ship_days))
    rounded_lines = filtered_lines.withColumn(
        "total_price", round_to_cents(F.col("total_price"))
    )
    return sum_unrounded_by_city(rounded_lines, orders)


def sum_unrounded_by_city(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``TotalPrice`` per ``City`` without rounding; null if no line has a price."""
    joined = aggregate_order_lines(
        lines, orders, ["city"], sums={"ticks": F.sum(to_ticks(F.col("total_price")))}
    )
    return joined.groupBy(F.col("city").alias("City")).agg(
        from_ticks(F.sum("ticks")).alias("TotalPrice")
    )


def sum_order_value_by_city(orders: DataFrame) -> DataFrame:
    """Return ``totalValue`` per state and city: units times price, rounded to a whole number per order, then summed."""
    order_value = round_half_away(F.col("num_units") * F.col("total_price"))
    return orders.groupBy("state", "city").agg(F.sum(order_value).alias("totalValue"))


def sum_by_normalized_city(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return revenue per state and city after normalizing case and whitespace.

    Revenue is pre-aggregated by raw spelling, so normalization runs once per spelling rather than per order.
    """
    by_spelling = _sum_ticks_by(
        aggregate_order_lines(lines, orders, ["state", "city"]), "state", "city"
    )
    return by_spelling.groupBy(
        F.upper(normalize_spaces(F.col("state"))).alias("state_key"),
        F.lower(normalize_spaces(F.col("city"))).alias("city_key"),
    ).agg(F.count_distinct("city").alias("spellings"), _sum_revenue())


def compare_rounding_methods(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each city's total under three methods: rounding the sum, or each price to cents or whole units."""
    price = F.col("total_price")
    sums = {
        "sum_then_cents": sum_ticks(price),
        "cents_then_sum": sum_ticks(F.col("in_cents")),
        "whole_then_sum": sum_ticks(F.col("in_units")),
    }
    rounded_lines = lines.withColumns(
        {"in_cents": round_to_cents(price), "in_units": round_half_away(price)}
    )
    joined = aggregate_order_lines(rounded_lines, orders, ["city"], sums=sums)
    return joined.groupBy("city").agg(
        *(rounded_total(F.sum(name)).alias(name) for name in sums)
    )


def compute_rollup(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return line count, distinct order count and revenue per city, per state and overall, labeled by ``level``.

    After the join, each order's few addresses are in the same partition. Flagging the first row per order
    and per (order, state) turns the distinct counts into plain sums without an extra shuffle.
    """
    order_window = Window.partitionBy("order_id").orderBy("state", "city")
    is_first_in_order = F.row_number().over(order_window) == 1
    is_first_in_state = is_first_in_order | ~F.lag("state").over(
        order_window
    ).eqNullSafe(F.col("state"))
    city_totals = (
        aggregate_order_lines(lines, orders, ["state", "city"])
        .withColumns(
            {"opens_order": is_first_in_order, "opens_state": is_first_in_state}
        )
        .groupBy("state", "city")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("ticks").alias("ticks"),
            F.count("*").alias("city_orders"),
            F.count_if("opens_state").alias("state_orders"),
            F.count_if("opens_order").alias("total_orders"),
        )
    )

    def build_level_struct(level: str, *group_cols: str) -> Column:
        location_cols = (
            F.col(name) if name in group_cols else F.lit(None).alias(name)
            for name in ("state", "city")
        )
        return F.struct(
            F.lit(level).alias("level"),
            *location_cols,
            F.col(f"{level}_orders").alias("order_count"),
        )

    levels = F.array(
        build_level_struct("city", "state", "city"),
        build_level_struct("state", "state"),
        build_level_struct("total"),
    )
    # Emit the grand total even when the join result is empty.
    zero_total = lines.sparkSession.sql(
        "SELECT 'total' AS level, 0L AS order_count, 0L AS line_count, 0D AS ticks"
    )
    return (
        city_totals.select(F.inline(levels), "line_count", "ticks")
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "state", "city")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("order_count").alias("order_count"),
            _sum_revenue(),
        )
    )


def compute_monthly_growth(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return revenue per state and order month, with the revenue exactly one and twelve calendar months earlier."""
    dated_orders = orders.filter(F.col("order_date").isNotNull()).withColumn(
        "order_month", month_start("order_date")
    )
    monthly = (
        aggregate_order_lines(lines, dated_orders, ["state", "order_month"])
        .groupBy("state", "order_month")
        .agg(_sum_revenue())
    )
    month_window = Window.partitionBy("state").orderBy(month_index("order_month"))
    return monthly.withColumns(
        {
            "previous_month": F.max("revenue").over(month_window.rangeBetween(-1, -1)),
            "previous_year": F.max("revenue").over(month_window.rangeBetween(-12, -12)),
        }
    ).withColumn(
        "year_ratio",
        F.when(F.col("previous_year") > 0, F.col("revenue") / F.col("previous_year")),
    )


def compute_rolling_by_city(
    lines: DataFrame, orders: DataFrame, days: int = 28
) -> DataFrame:
    """Return daily, rolling (last ``days`` calendar days) and cumulative revenue per city and ship date.

    The windows run over daily totals, so even the largest city has only one row per calendar day.
    """
    shipped_lines = lines.filter(F.col("ship_date").isNotNull())
    daily = _sum_ticks_by(
        aggregate_order_lines(shipped_lines, orders, ["city"], ["ship_date"]),
        "city",
        "ship_date",
    )
    date_window = Window.partitionBy("city").orderBy("day_number")
    return daily.withColumn("day_number", F.unix_date("ship_date")).select(
        "city",
        "ship_date",
        rounded_total(F.col("ticks")).alias("day_revenue"),
        rounded_total(F.sum("ticks").over(date_window.rangeBetween(1 - days, 0))).alias(
            f"revenue_{days}d"
        ),
        rounded_total(F.sum("ticks").over(date_window)).alias("revenue_to_date"),
    )


def compute_payment_mix(
    orders: DataFrame, payment_types: Sequence[str] = PAYMENT_TYPES
) -> DataFrame:
    """Pivot order value per state and year by lowercase payment type, grouping unlisted types under ``other``."""
    by_type = orders.groupBy(
        "state", F.year("order_date").alias("order_year"), "payment_type"
    ).agg(sum_ticks(F.col("total_price")).alias("ticks"))
    normalized_type = F.lower(F.trim("payment_type"))
    pivot_key = F.when(
        normalized_type.isin(list(payment_types)), normalized_type
    ).otherwise("other")
    pivot_cols = (
        rounded_total(
            F.sum(F.when(F.col("heading") == name, F.col("ticks")).otherwise(0.0))
        ).alias(name)
        for name in (*payment_types, "other")
    )
    return (
        by_type.withColumn("heading", pivot_key)
        .groupBy("state", "order_year")
        .agg(*pivot_cols)
    )


def _sum_ticks_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("ticks").alias("ticks"))


def _sum_revenue() -> Column:
    return rounded_total(F.sum("ticks")).alias("revenue")
