"""Impute missing delivery address fields from other orders with the same zip code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import lookup_join

_LOCATION_COLUMNS = ("state", "city")


def get_most_common_locations(orders: DataFrame) -> DataFrame:
    """Return the most common state and city among each ``zip_code``'s complete addresses, in the ``usual`` struct.

    Strings are compared exactly. Ties are broken by state and then city, in ascending order.
    """
    counts = (
        orders.filter(_is_address_complete() & _is_not_blank("zip_code"))
        .groupBy("zip_code", *_LOCATION_COLUMNS)
        .count()
    )
    return counts.groupBy("zip_code").agg(
        F.min(F.struct(-F.col("count"), *_LOCATION_COLUMNS)).alias("usual")
    )


def repair_addresses(orders: DataFrame) -> DataFrame:
    """Return each order row's address, filling a missing state or city from its zip code's most common location.

    A value is missing if it is null, empty or only spaces. Repaired rows have the ``outcome`` 'filled'. Other rows
    are unchanged: 'complete' if state and city are both present, 'unknown' if the zip code has no known location,
    and 'conflict' if the existing state or city differs from that location. Only incomplete rows are joined.
    """
    complete = orders.filter(_is_address_complete()).select(
        "order_id", "zip_code", *_LOCATION_COLUMNS, F.lit("complete").alias("outcome")
    )
    incomplete = orders.filter(~_is_address_complete()).select(
        "order_id", "zip_code", *_LOCATION_COLUMNS
    )

    state_differs, city_differs = (
        _is_not_blank(name) & (F.col(name) != F.col("usual")[name])
        for name in _LOCATION_COLUMNS
    )
    outcome = (
        F.when(F.isnull("usual"), "unknown")
        .when(state_differs | city_differs, "conflict")
        .otherwise("filled")
    )
    location_cols = (
        F.when(outcome == "filled", F.col("usual")[name]).otherwise(F.col(name))
        for name in _LOCATION_COLUMNS
    )
    joined = lookup_join(
        incomplete, get_most_common_locations(orders), ["zip_code"], "left"
    )
    return complete.union(
        joined.select("order_id", "zip_code", *location_cols, outcome)
    )


def _is_not_blank(col_name: str) -> Column:
    return F.col(col_name).isNotNull() & (F.trim(col_name) != "")


def _is_address_complete() -> Column:
    return _is_not_blank("state") & _is_not_blank("city")
