"""Strict parsing of string fields into typed values. Malformed input becomes null instead of raising an error.

Spark's built-in casts are too lenient for money and dates: they accept ``NaN`` and ``12d`` as amounts and
parse ``2023`` as January 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

_TYPE_PATTERNS = {
    DoubleType(): r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``.

    Integers must be digits with an optional sign, within the type's range. Amounts must be decimal numbers
    with an optional decimal point. Dates must be valid calendar dates in ``yyyy-MM-dd`` format.
    """
    if data_type == StringType():
        return text
    if isinstance(data_type, IntegralType):
        # The cast is lenient only about padding, and checking the first and last characters is cheaper than a regex.
        return F.when(
            text.between("+", ":") & F.substring(text, -1, 1).between("0", "9"),
            text.try_cast(data_type),
        )
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"Delivered files cannot hold fields of type {data_type.simpleString()}."
        )
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def parse_day_first(text: Column) -> Column:
    """Parse a date in strict ``dd/MM/yyyy`` format, returning null if it is invalid."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(text.like("__/__/____"), parse_field(iso_date, DateType()))
