"""Helpers for array, map and struct columns. Missing elements and keys yield null instead of failing the job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def doubled(number: Column) -> Column:
    """Multiply a 32-bit integer by two, casting to long first to avoid overflow."""
    return number.cast("long") * 2


def append_suffix(array_col: Column, suffix: str) -> Column:
    """Append ``suffix`` to every array element. Null elements stay null."""
    return F.transform(array_col, lambda text: F.concat(text, F.lit(suffix)))


def filter_equal(array_col: Column, value: object) -> Column:
    """Return the array elements equal to ``value``, including duplicates."""
    return F.filter(array_col, lambda item: item == value)


def count_where(array_col: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``. Return null for a null array."""
    return F.array_size(F.filter(array_col, predicate))


def has_key(map_col: Column, key: object) -> Column:
    """Check whether the map contains ``key``, even if its value is null. Return false for a null map."""
    return F.coalesce(F.map_contains_key(map_col, key), F.lit(False))


def flatten_map_values(map_col: Column) -> Column:
    """Flatten a map's array values into one array in stored order, skipping null arrays."""
    return F.flatten(F.array_compact(F.map_values(map_col)))


def tuple_field_names(num_fields: int) -> list[str]:
    """Return the field names of a tuple struct with ``num_fields`` fields."""
    return [f"item_{position}" for position in range(1, num_fields + 1)]


def as_tuple(columns: Sequence[Column]) -> Column:
    """Combine columns of any type into a struct with fields ``item_1``, ``item_2`` and so on."""
    return F.struct(
        *(
            column.alias(name)
            for column, name in zip(columns, tuple_field_names(len(columns)))
        )
    )


def format_tuple(struct_col: Column, num_fields: int) -> Column:
    """Format a tuple struct with ``num_fields`` fields as a string, such as ``(Ann,null,true)``."""
    formatted_fields = (
        F.coalesce(struct_col[name].cast("string"), F.lit("null"))
        for name in tuple_field_names(num_fields)
    )
    return F.concat(F.lit("("), F.concat_ws(",", *formatted_fields), F.lit(")"))


def integer_array(values: Sequence[int]) -> Column:
    """Build an array of longs that adds a single literal to the query plan, regardless of its length."""
    if not values:
        return F.array().cast("array<bigint>")
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def count_at_most(boundaries: Sequence[int], value: Column) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``value`` using binary search. Return 0 for null."""
    steps = [2**power for power in reversed(range(len(boundaries).bit_length() + 1))]
    boundary_array = integer_array(boundaries)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundary_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
