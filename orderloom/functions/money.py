"""Rounding and aggregation of monetary amounts.

Amounts are doubles, and floating-point sums depend on task completion order, so a total on a half-cent
boundary can round differently between runs. Totals are therefore stored in fixed-point *ticks*, or
ten-thousandths of a currency unit. Adding and subtracting whole ticks is exact up to 900 billion
units, so totals are deterministic regardless of partitioning, batching or incremental updates. Unlike decimals,
ticks cost no more than doubles, and amounts beyond that range or scale lose precision instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_UNIT = 10_000.0


def to_ticks(amount: Column) -> Column:
    """Convert an amount to ticks. The result is a whole number if the amount has at most four decimal places."""
    scaled = amount * TICKS_PER_UNIT
    rounded = F.rint(scaled)
    return F.when(rounded / TICKS_PER_UNIT == amount, rounded).otherwise(scaled)


def from_ticks(ticks: Column) -> Column:
    """Convert ticks to an unrounded amount."""
    return ticks / TICKS_PER_UNIT


def sum_ticks(amount: Column) -> Column:
    """Aggregate function: sum the amounts in ticks, treating nulls as 0."""
    return F.coalesce(F.sum(to_ticks(amount)), F.lit(0.0))


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places. Ties in the printed decimal value round away from zero, so 1.005 becomes 1.01."""
    return F.round(amount, 2)


def rounded_total(ticks: Column) -> Column:
    """Convert a total in ticks to an amount rounded to cents."""
    return round_to_cents(from_ticks(ticks))


def round_half_away(amount: Column) -> Column:
    """Round to whole units with ties away from zero: 2.5 becomes 3 and -2.5 becomes -3.

    Equivalent to Spark's ``round``, which allocates a decimal object per row and is several times slower.
    """
    nearest = F.rint(amount)
    return F.when(
        F.abs(amount - nearest) == 0.5, amount + F.signum(amount) * 0.5
    ).otherwise(_normalize_negative_zero(nearest))


def round_half_ceiling(amount: Column) -> Column:
    """Round to whole units with ties toward positive infinity: 2.5 becomes 3 and -2.5 becomes -2."""
    nearest = F.rint(amount)
    return F.when(amount - nearest == 0.5, nearest + 1).otherwise(
        _normalize_negative_zero(nearest)
    )


def _normalize_negative_zero(amount: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return amount + 0.0
