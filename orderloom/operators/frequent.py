"""Approximate frequent values (heavy hitters), computed in one pass that shuffles only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Merge sketches in two stages so that no task receives a sketch from every input partition.
_MERGE_GROUPS = 256


def approx_frequent_values(
    df: DataFrame, column: str, share: float, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values estimated to make up at least ``share`` of their ``by`` group.

    The result has the ``by`` columns, ``column``, ``occurrences`` and ``share``. Counts are never underestimated,
    so no value above ``share`` is missed, and are overestimated by at most ``error`` times the group size.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError(
            "share must be at most 1 and more than twice the error, which must be positive."
        )
    max_items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (share - error))
    sketches = (
        df.filter(F.col(column).isNotNull())
        .select(
            *by,
            F.col(column).alias("item"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy(*by, "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("size"),
        )
    )
    # Group by a constant: with no grouping key, Spark fails trying to combine zero sketches in an empty partition.
    return (
        sketches.groupBy(*by, F.lit(True).alias("everything"))
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
            ).alias("top"),
            F.sum("size").alias("size"),
        )
        .select(*by, "size", F.inline("top"))
        .withColumn("share", F.col("count") / F.col("size"))
        .filter(F.col("share") >= share)
        .select(
            *by,
            F.col("item").alias(column),
            F.col("count").alias("occurrences"),
            "share",
        )
    )
