"""Anomaly scoring of orders against each customer's order history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import rounded_total, to_ticks
from orderloom.functions.text import normalize_spaces
from orderloom.operators.skew import find_skewed_keys, lookup_join
from orderloom.workspace import materialize_to_parquet

ASPECTS = ("value", "size", "address", "payment")

# Smooth each customer's statistics with this many average orders to avoid overfitting a short history.
PRIOR_ORDERS = 3

_NUMERIC_ASPECT_COLUMNS = {"value": "order_value", "size": "order_units"}
_PROFILE_KEYS = ("customer_id", "address", "payment")


def score_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Score each distinct order row with a non-null id: a surprise per aspect, their sum ``score``, and ``main_reason``.

    Each order is compared with the customer's other orders (leave-one-out). For value and size, taken
    from the order lines when available, the surprise is half the squared z-score on a log scale. For
    address and payment type it is the negative log of their relative frequency in the customer's orders.
    Guest and first orders have no history, so they are scored only on value and size, against all orders.
    """
    features = materialize_to_parquet(
        _build_order_features(lines, orders), "described-orders"
    )
    global_stats = features.agg(
        *(
            F.struct(F.avg(name), F.var_pop(name)).alias(name)
            for name in _NUMERIC_ASPECT_COLUMNS
        )
    ).first()
    with_profiles = lookup_join(
        features, _build_customer_profiles(features), _PROFILE_KEYS, "left"
    )

    order_count = F.coalesce("orders", F.lit(1))
    surprises = {
        name: _numeric_surprise(name, order_count - 1, *global_stats[name])
        for name in _NUMERIC_ASPECT_COLUMNS
    }
    surprises |= {
        name: F.log(order_count / F.coalesce(f"same_{name}", F.lit(1)))
        for name in ("address", "payment")
    }
    scored = with_profiles.select(
        "order_id",
        "customer_id",
        "order_date",
        *_NUMERIC_ASPECT_COLUMNS.values(),
        *(
            _quantize_score(surprises[name]).alias(f"{name}_surprise")
            for name in ASPECTS
        ),
    )
    aspect_scores = (
        F.struct(
            F.col(f"{name}_surprise").alias("surprise"), F.lit(name).alias("aspect")
        )
        for name in ASPECTS
    )
    return scored.withColumns(
        {
            "score": _quantize_score(
                sum(F.col(f"{name}_surprise") for name in ASPECTS)
            ),
            "main_reason": F.greatest(*aspect_scores)["aspect"],
        }
    )


def _build_order_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the four aspects of each order, normalizing case and whitespace in address and payment type."""
    line_totals = lines.groupBy("order_id").agg(
        F.sum(to_ticks(F.col("total_price"))).alias("line_ticks"),
        F.sum("num_units").alias("line_units"),
    )
    valid_orders = orders.filter(F.col("order_id").isNotNull()).drop(
        "campaign_id", "zip_code", "num_order_lines"
    )
    (skewed_order_keys,) = find_skewed_keys(["order_id"], valid_orders)
    joined = lookup_join(
        valid_orders.distinct(), line_totals, ["order_id"], "left", skewed_order_keys
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        rounded_total(
            F.coalesce("line_ticks", to_ticks(F.col("total_price")), F.lit(0.0))
        ).alias("order_value"),
        F.coalesce("line_units", "num_units", F.lit(0)).alias("order_units"),
        F.lower(
            F.concat_ws(
                "|", normalize_spaces(F.col("state")), normalize_spaces(F.col("city"))
            )
        ).alias("address"),
        F.lower(F.coalesce(F.trim("payment_type"), F.lit(""))).alias("payment"),
    ).withColumns(
        {
            name: F.log1p(F.abs(column))
            for name, column in _NUMERIC_ASPECT_COLUMNS.items()
        }
    )


def _build_customer_profiles(features: DataFrame) -> DataFrame:
    """Return customer-level moments and address and payment counts, per customer, address and payment type.

    The windows run over pre-aggregated rows, so even a reseller has only one row per city and payment type.
    """
    moments = {f"sum_{name}": F.sum(name) for name in _NUMERIC_ASPECT_COLUMNS}
    moments |= {
        f"squares_{name}": F.sum(F.col(name) * F.col(name))
        for name in _NUMERIC_ASPECT_COLUMNS
    }
    summary = (
        features.filter(F.col("customer_id").isNotNull())
        .groupBy(*_PROFILE_KEYS)
        .agg(
            F.count("*").alias("orders"),
            *(agg_expr.alias(name) for name, agg_expr in moments.items()),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    return summary.select(
        *_PROFILE_KEYS,
        *(
            F.sum(name).over(customer_window).alias(name)
            for name in ("orders", *moments)
        ),
        *(
            F.sum("orders")
            .over(Window.partitionBy("customer_id", name))
            .alias(f"same_{name}")
            for name in ("address", "payment")
        ),
    )


def _quantize_score(score: Column) -> Column:
    """Round to four decimals to mask floating-point error that depends on row order. Much cheaper than ``round``."""
    return F.rint(score * 10_000) / 10_000


def _numeric_surprise(
    name: str,
    other_count: Column,
    global_mean: float | None,
    global_variance: float | None,
) -> Column:
    if not global_variance:
        return F.lit(0.0)
    value = F.col(name)
    other_sum = F.coalesce(F.col(f"sum_{name}") - value, F.lit(0.0))
    other_sum_squares = F.coalesce(F.col(f"squares_{name}") - value**2, F.lit(0.0))
    mean = (other_sum + PRIOR_ORDERS * global_mean) / (other_count + PRIOR_ORDERS)
    mean_square = (
        other_sum_squares + PRIOR_ORDERS * (global_variance + global_mean**2)
    ) / (other_count + PRIOR_ORDERS)
    return (value - mean) ** 2 / F.greatest(mean_square - mean**2, F.lit(1e-9)) / 2
