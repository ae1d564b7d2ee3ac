"""Pre-load validation of delivered files, read as rows of ``file_name``, ``line_no`` and ``raw_line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.fields import parse_field
from orderloom.functions.text import is_blank
from orderloom.sources.delivered import SEPARATOR


def audit_files(raw_lines: DataFrame, schema: StructType) -> DataFrame:
    """Check each file's header against the schema and count its data, blank, short, long and duplicate lines.

    Fields are mapped by position, so a header or field count mismatch is the only sign of schema drift.
    """
    line = F.col("raw_line")
    is_header = F.col("is_header")
    distinct_lines = raw_lines.groupBy(
        "file_name", (F.col("line_no") == 1).alias("is_header"), line
    ).count()
    classified_lines = distinct_lines.withColumns(
        {
            "is_data": ~is_header & ~is_blank(line),
            "fields": F.size(F.split(line, SEPARATOR)),
        }
    )
    is_data = F.col("is_data")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return classified_lines.groupBy("file_name").agg(
        F.bool_or(
            is_header & (F.lower(line) == SEPARATOR.join(schema.names).lower())
        ).alias("header_ok"),
        count_lines_where(is_data).alias("data_lines"),
        count_lines_where(~is_header & ~is_data).alias("blank_lines"),
        count_lines_where(is_data & (F.col("fields") < len(schema))).alias(
            "short_lines"
        ),
        count_lines_where(is_data & (F.col("fields") > len(schema))).alias(
            "long_lines"
        ),
        (count_lines_where(is_data) - F.count_if(is_data)).alias("repeated_lines"),
    )


def enforce_schema(
    raw_lines: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Parse data lines against the schema and return the valid typed rows and the rejected lines.

    Every field is required. Rejected lines keep their file name, line number and raw text. ``reason`` is
    the first of 'field_count', 'missing' and 'unparsable' that applies, and ``column_name`` is the
    leftmost column with that error.
    """
    line, fields = F.col("raw_line"), F.col("fields")
    parsed_lines = (
        raw_lines.filter((F.col("line_no") != 1) & ~is_blank(line))
        .withColumn("fields", _with_pushdown_barrier(F.split(line, SEPARATOR)))
        .withColumn("row", _with_pushdown_barrier(_parse_fields(fields, schema)))
    )
    first_empty_col = F.get(
        F.lit(schema.names), (F.array_position(fields, "") - 1).cast("int")
    )
    first_unparsable_col = F.coalesce(
        *(F.when(F.col("row")[name].isNull(), name) for name in schema.names)
    )
    reason = (
        F.when(F.size(fields) != len(schema), "field_count")
        .when(first_empty_col.isNotNull(), "missing")
        .when(first_unparsable_col.isNotNull(), "unparsable")
    )
    column_name = F.when(
        F.size(fields) == len(schema), F.coalesce(first_empty_col, first_unparsable_col)
    )
    valid_rows = parsed_lines.filter(reason.isNull()).select("row.*")
    rejected_lines = parsed_lines.filter(reason.isNotNull()).select(
        "file_name",
        "line_no",
        line,
        reason.alias("reason"),
        column_name.alias("column_name"),
    )
    return valid_rows, rejected_lines


def _parse_fields(fields: Column, schema: StructType) -> Column:
    parsed = (
        parse_field(F.get(fields, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    )
    return F.struct(*parsed)


def _with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown.

    Spark otherwise inlines the expression into every filter that references its column.
    """
    return F.explode(F.array(expr))
