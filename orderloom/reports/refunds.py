"""Match refunds to purchases using an as-of join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.order_join import join_lines_to_orders
from orderloom.operators.skew import lookup_join
from orderloom.workspace import materialize_to_parquet

_PURCHASE_KEYS = ["customer_id", "product_id", "order_date"]
_PURCHASE_COLUMNS = ("order_line", "num_units", "unit_price")


def match_refunds(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Match and validate each refund against the customer's latest purchase of the product on or before that day.

    A refund is a line with negative units and appears once per matching order row. Same-day purchase ties are
    broken by the highest line ID, units and unit price. ``status`` is the first of 'no_purchase', 'more_units'
    and 'higher_price' that applies, or 'ok' otherwise. Refunds with a null customer, product or date never match.
    """
    order_headers = orders.select("order_id", "customer_id", "order_date")
    refund_lines = lines.filter(F.col("num_units") < 0).select(
        "order_id", "product_id", *_PURCHASE_COLUMNS
    )
    refunds = materialize_to_parquet(
        join_lines_to_orders(refund_lines, order_headers), "refunds"
    )

    # Reduce purchases and refunds to daily grain first, so each window partition has at most two rows per day.
    refund_keys = refunds.select(_PURCHASE_KEYS).dropna().distinct()
    timeline = _get_daily_purchases(lines, order_headers).unionByName(
        refund_keys, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("customer_id", "product_id").orderBy("order_date")
    matches = timeline.withColumn("match", F.max("purchase").over(as_of_window)).filter(
        F.col("purchase").isNull()
    )

    status = (
        F.when(F.col("match").isNull(), "no_purchase")
        .when(F.col("num_units") + F.col("match.num_units") < 0, "more_units")
        .when(F.col("unit_price") > F.col("match.unit_price"), "higher_price")
        .otherwise("ok")
    )
    return lookup_join(
        refunds, matches.drop("purchase"), _PURCHASE_KEYS, "left"
    ).select(
        "order_line",
        *_PURCHASE_KEYS,
        F.col("match.order_line").alias("purchase_line"),
        F.datediff("order_date", "match.order_date").alias("days_since"),
        status.alias("status"),
    )


def _get_daily_purchases(lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Return the highest-precedence ``purchase`` per customer, product and day, deduplicating before the join."""
    grouped_purchases = (
        lines.filter(F.col("num_units") > 0)
        .dropna(subset="product_id")
        .groupBy("order_id", "product_id")
    )
    deduped_purchases = grouped_purchases.agg(
        F.max(F.struct(*_PURCHASE_COLUMNS)).alias("best")
    ).select("order_id", "product_id", "best.*")
    joined = join_lines_to_orders(
        materialize_to_parquet(deduped_purchases, "purchased-products"),
        materialize_to_parquet(order_headers.dropna().distinct(), "buyers"),
    )
    return joined.groupBy(_PURCHASE_KEYS).agg(
        F.max(F.struct("order_date", *_PURCHASE_COLUMNS)).alias("purchase")
    )
