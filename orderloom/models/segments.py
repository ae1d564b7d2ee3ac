"""Clustering customers by recency, frequency and spend (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import rounded_total, sum_ticks
from orderloom.reports.customers import filter_customer_orders, with_recency
from orderloom.workspace import checkpoint_reliably

_RFM_COLUMNS = ("recency_days", "order_rows", "spend")

Centroid = Sequence[float]


def segment_customers(
    orders: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, order row count, spend (floored at 0) and zero-based ``segment``.

    K-means runs on the three log-transformed, standardised features. It is fitted on all customers, as distinct
    points weighted by count, and each is assigned to the nearest centroid. No segment is empty unless there are
    fewer distinct points than segments. Segments are numbered by ascending centroid spend.
    """
    totals = checkpoint_reliably(
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_rows"),
            F.greatest(
                rounded_total(sum_ticks(F.col("total_price"))), F.lit(0.0)
            ).alias("spend"),
        )
    )
    customers = with_recency(totals).select("customer_id", *_RFM_COLUMNS)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))

    features = _standardise_features(customers)
    centroids = sorted(
        _fit_centroids(customers, features, n_segments, seed),
        key=lambda centroid: centroid[-1],
    )
    return customers.withColumn(
        "segment", _nearest_centroid(features, centroids)["segment"]
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = [F.log1p(name) for name in _RFM_COLUMNS]
    moments = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], n_segments: int, seed: int
) -> list[Centroid]:
    points = checkpoint_reliably(
        customers.groupBy(F.array(*features).alias("point"))
        .count()
        .sortWithinPartitions("point")
    )
    # The default solver fails when there are fewer points than segments.
    k_means = KMeans(
        k=n_segments, seed=seed, weightCol="count", maxIter=60, tol=1e-5, solver="row"
    )
    centroids = k_means.fit(
        points.withColumn("features", array_to_vector(F.col("point")))
    ).clusterCenters()

    # K-means can leave a cluster empty. Reseed it with the point farthest from its nearest centroid.
    coordinates = [F.col("point")[axis] for axis in range(len(features))]
    while True:
        by_segment = points.select(
            "point", _nearest_centroid(coordinates, centroids).alias("nearest")
        ).groupBy("nearest.segment")
        farthest_by_segment = dict(
            by_segment.agg(F.max(F.struct("nearest.distance", "point"))).collect()
        )
        centroids, farthest = [
            centroids[segment] for segment in sorted(farthest_by_segment)
        ], max(farthest_by_segment.values())
        if len(centroids) == n_segments or not farthest.distance:
            return centroids
        centroids.append(farthest.point)


def _nearest_centroid(features: list[Column], centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``segment``."""
    candidates = (
        F.struct(
            sum(
                (feature - float(centroid_value)) ** 2
                for feature, centroid_value in zip(features, centroid)
            ).alias("distance"),
            F.lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))
