"""Exact quantiles from value counts.

Spark's ``median`` and ``percentile`` buffer all distinct values of a group in the memory of one task.
These functions count each value first and then compute running counts, splitting groups that are still large.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.running import add_window_columns
from orderloom.workspace import checkpoint_reliably


def quantile_from_running_counts(
    value_col: str, running_col: str, total_col: str, quantile: Fraction
) -> Column:
    """Return an aggregate for the smallest value whose running count is at least ``quantile`` of the total count."""
    return F.min(
        F.when(
            F.col(running_col) * quantile.denominator
            >= F.col(total_col) * quantile.numerator,
            F.col(value_col),
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the named ``quantiles`` of each group's non-null values using the nearest-rank method."""
    return (
        _running_counts(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            *(
                quantile_from_running_counts(
                    value_col, "running_n", "total_n", q
                ).alias(name)
                for name, q in quantiles.items()
            )
        )
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two if the count is even."""
    lower = quantile_from_running_counts(
        value_col, "running_n", "total_n", Fraction(1, 2)
    )
    upper = F.min(F.when(F.col("running_n") * 2 > F.col("total_n"), F.col(value_col)))
    return (
        _running_counts(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def _running_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )
    return add_window_columns(
        checkpoint_reliably(counts) if group_cols else counts,
        group_cols,
        [value_col],
        sums=["n"],
    )
