"""Predicting which existing customers will order again."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.models.classifier import fit_classifier, with_probability
from orderloom.reports.customers import filter_customer_orders

_FEATURES = ("recency", "tenure", "frequency", "frequency_last_year", "missed_orders")

# Smoothing term added to a customer's active span, so the first one or two orders don't inflate the order rate.
_SETTLING_DAYS = 90


def predict_repeat_purchases(
    orders: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Predict the probability that each customer with an order before ``as_of`` orders again within ``months``.

    The model is trained on a cutoff ``months`` earlier, whose labels are known by ``as_of``.
    Later orders only populate the ground-truth ``ordered_again`` label and never leak into the predictions.
    """
    cutoff = F.lit(as_of)
    training_data = _build_customer_features(
        orders, F.add_months(cutoff, -months), until=cutoff
    ).drop("customer_id")
    model = fit_classifier(
        training_data,
        "ordered_again",
        [VectorAssembler(inputCols=_FEATURES, outputCol="features")],
    )
    scoring_data = _build_customer_features(
        orders, cutoff, until=F.add_months(cutoff, months)
    )
    return with_probability(model, scoring_data, "repeat_probability").drop(*_FEATURES)


def _build_customer_features(
    orders: DataFrame, cutoff: Column, until: Column
) -> DataFrame:
    """Build customer features from orders before ``cutoff``, labelled by whether another followed before ``until``."""
    age = F.datediff(cutoff, "order_date")
    past_age = F.when(age > 0, age)
    customers = (
        filter_customer_orders(orders)
        .filter(F.col("order_date") < until)
        .groupBy("customer_id")
        .agg(
            F.bool_or(age <= 0).alias("ordered_again"),
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            F.count(past_age).alias("frequency"),
            F.count_if(past_age <= 365).alias("frequency_last_year"),
        )
        .filter(F.col("frequency") > 0)
    )
    # Estimate how many orders the customer would have placed since the last one at their historical order rate.
    order_rate = F.col("frequency") / (
        F.col("tenure") - F.col("recency") + _SETTLING_DAYS
    )
    return customers.withColumn(
        "missed_orders", order_rate * F.col("recency")
    ).withColumns({name: F.log1p(name) for name in _FEATURES})
