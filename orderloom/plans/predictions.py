"""Machine learning jobs that train on orders before a cutoff date and make predictions for later ones."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.models import late_shipments, recommendations
from orderloom.models.forecast import forecast_orders
from orderloom.models.repeat_purchases import predict_repeat_purchases
from orderloom.models.segments import segment_customers
from orderloom.models.unusual_orders import score_orders
from orderloom.sources.tables import read_lines, read_orders
from orderloom.workspace import new_scratch_path, materialize_to_parquet

CUTOFF_DATE = date(2024, 7, 1)
FORECAST_START = date(2024, 12, 1)


def late_shipment_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts which lines take over a week to ship, then reload it to score later lines."""
    lines = read_lines(spark, data_dir)
    orders = read_orders(spark, data_dir)
    is_before_cutoff = F.col("order_date") < cutoff
    model_dir = model_dir or new_scratch_path(spark, "late-shipment-model")
    model = late_shipments.train(
        late_shipments.shipped_lines(lines, orders.filter(is_before_cutoff))
    )
    model.save(model_dir)

    holdout = late_shipments.shipped_lines(lines, orders.filter(~is_before_cutoff))
    predictions = late_shipments.score(PipelineModel.load(model_dir), holdout)
    return predictions.select("order_line", "order_id", "is_late", "late_probability")


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE, months: int = 6
) -> DataFrame:
    """Predict which existing customers reorder in the months after the cutoff, and include the actual outcomes."""
    return predict_repeat_purchases(read_orders(spark, data_dir), cutoff, months)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_orders(spark, data_dir), segments, seed)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE, count: int = 10
) -> DataFrame:
    """Recommend products that each customer had not bought before the cutoff.

    Uses association rules mined from all customers' purchase history.
    """
    training_orders = read_orders(spark, data_dir).filter(F.col("order_date") < cutoff)
    purchases = materialize_to_parquet(
        recommendations.get_distinct_purchases(
            read_lines(spark, data_dir), training_orders
        ),
        "purchases",
    )
    return recommendations.recommend(
        purchases, recommendations.mine_association_rules(purchases), count
    )


def daily_order_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 31
) -> DataFrame:
    """Forecast daily order counts per state from ``start`` onwards, and include the actual counts."""
    return forecast_orders(read_orders(spark, data_dir), start, days)


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores used to queue orders for review.

    Scores measure how unusual an order's value, size, address and payment type are for its customer.
    """
    return score_orders(read_lines(spark, data_dir), read_orders(spark, data_dir))
