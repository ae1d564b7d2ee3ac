"""Column expressions for dates and calendar periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(value: date | None) -> Column:
    """Convert a collected date to a literal column. ``F.lit`` rejects sentinel dates such as 0001-01-01."""
    return F.lit(value and value.isoformat()).cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, for differences and window frames measured in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
