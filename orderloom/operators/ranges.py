"""Explode a count column into that many rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import get_shuffle_partitions


def explode_range(df: DataFrame, end_col: str, block: int = 10_000) -> DataFrame:
    """Repeat each row for every integer ``value`` from 1 to ``end_col``, inclusive.

    Ranges longer than ``block`` are split into blocks and expanded in parallel, so a count of two
    billion is neither built as one in-memory array nor processed by a single task.
    """
    end = F.col(end_col)
    short_ranges = df.filter(end.between(1, block)).withColumn(
        "value", F.explode(F.sequence(F.lit(1), end))
    )
    block_start = F.col("_first")
    long_ranges = (
        df.filter(end > block)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1).cast("long"), end, F.lit(block)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(
            "value",
            F.explode(F.sequence(block_start, F.least(block_start + block - 1, end))),
        )
        .select(*df.columns, F.col("value").cast(short_ranges.schema["value"].dataType))
    )
    return short_ranges.unionByName(long_ranges)
