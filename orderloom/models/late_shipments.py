"""Predicting at order time which order lines will ship late."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.models.classifier import fit_classifier, with_probability
from orderloom.operators.order_join import join_lines_to_orders
from orderloom.reports.shipping import LATE_AFTER_DAYS

# Feature hashing dimension. Hashing keeps the model size fixed and handles unseen categories at scoring time.
_NUM_FEATURES = 2**16


def shipped_lines(
    lines: DataFrame, orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return the shipped lines with the attributes known at order time and an ``is_late`` label."""
    joined = join_lines_to_orders(
        lines.select("order_id", "order_line", "product_id", "ship_date").dropna(
            subset="ship_date"
        ),
        orders.select("order_id", "state", "payment_type", "order_date").dropna(
            subset="order_date"
        ),
    )
    return joined.withColumn(
        "is_late", F.datediff("ship_date", "order_date") > late_after_days
    ).drop("ship_date")


def train(history: DataFrame) -> PipelineModel:
    """Train a classifier on product, state, payment type and order month from :func:`shipped_lines`."""
    features = _categorical_features()
    examples = history.withColumns(features).select(*features, "is_late")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return fit_classifier(examples, "is_late", [hasher])


def score(model: PipelineModel, order_lines: DataFrame) -> DataFrame:
    """Add ``late_probability`` based on product id, state, payment type and order date, any of which may be null."""
    features = _categorical_features()
    return with_probability(
        model, order_lines.withColumns(features), "late_probability"
    ).drop(*features)


def _categorical_features() -> dict[str, Column]:
    return {
        "product_level": F.col("product_id").cast("string"),
        "state_level": F.upper(F.trim("state")),
        "payment_level": F.upper(F.trim("payment_type")),
        "month_level": F.month("order_date").cast("string"),
    }
