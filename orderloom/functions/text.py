"""Tokenization, substring and whitespace helpers for string columns. "Space" always means U+0020."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Split a line into tokens on every space.

    Leading and interior empty tokens are kept, and trailing ones are dropped. A line containing
    only spaces therefore has no tokens, while an empty line, which is not split at all, has one empty token.
    """
    return F.when(_has_only_spaces(line), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line), " ")
    )


def count_tokens(line: Column) -> Column:
    """Return the size of :func:`tokens` by counting spaces instead of building the array."""
    trimmed = F.rtrim(line)
    num_spaces = F.octet_length(trimmed) - F.octet_length(
        F.replace(trimmed, F.lit(" "))
    )
    return F.when(_has_only_spaces(line), 0).otherwise(num_spaces + 1)


def words(line: Column) -> Column:
    """Return the non-empty tokens of the line."""
    return F.array_remove(F.split(line, " "), "")


def suffix(text: Column, start: int) -> Column:
    """Drop the first ``start`` code points, returning an empty string if nothing remains."""
    if start < 0:
        raise ValueError("start must not be negative.")
    return F.substr(text, F.lit(start + 1))


def prefix_with_label(label: str, value: Column) -> Column:
    """Cast the value to string and prepend ``label`` and a space. Return null for a null value."""
    return F.concat(F.lit(f"{label} "), value.cast("string"))


def normalize_spaces(text: Column) -> Column:
    """Trim the text and collapse consecutive spaces. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(text), " {2,}", " "), F.lit(""))


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace, including tabs."""
    return line.rlike(r"\A\s*+\z")


def _has_only_spaces(line: Column) -> Column:
    return (F.rtrim(line) == "") & (line != "")
