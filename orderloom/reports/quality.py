"""Data quality checks for the loaded tables, which enforce no key or NOT NULL constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from orderloom.functions.billing import revenue
from orderloom.functions.money import TICKS_PER_UNIT, rounded_total, sum_ticks, to_ticks
from orderloom.operators.quantiles import exact_medians
from orderloom.operators.skew import counted_lookup_join, lookup_join
from orderloom.workspace import materialize_to_parquet

# Amounts are considered equal if they differ by at most half a cent.
PRICE_TOLERANCE = 0.005

# Deduplication keeps the row that sorts highest on these columns for each line ID. Nulls sort lowest.
LINE_PRECEDENCE = (
    "bill_date",
    "ship_date",
    "num_units",
    "total_price",
    "unit_price",
    "product_id",
    "order_id",
)


def is_line_total_consistent() -> Column:
    """Return whether the line total matches units times unit price, or null if any of the three is null."""
    return (
        F.abs(F.col("total_price") - revenue(F.col("num_units"), F.col("unit_price")))
        <= PRICE_TOLERANCE
    )


def find_mismatched_line_totals(lines: DataFrame) -> DataFrame:
    """Return lines whose total does not match units times unit price, along with the ``expected_price``."""
    expected_price = revenue(F.col("num_units"), F.col("unit_price")).alias(
        "expected_price"
    )
    return lines.filter(~is_line_total_consistent()).select(
        "order_line",
        "order_id",
        "num_units",
        "unit_price",
        "total_price",
        expected_price,
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank, exact distinct and most-frequent-value counts for every column of each table.

    Each table is scanned once, and a single shuffle counts the values of all columns.
    """
    table_columns: list[tuple[str, str]] = []
    unpivoted_tables = []
    for table_name, table in tables.items():
        encoded = (
            _to_profile_struct(
                len(table_columns) + i, table[field.name], field.dataType
            )
            for i, field in enumerate(table.schema)
        )
        unpivoted_tables.append(table.select(F.inline(F.array(*encoded))))
        table_columns += [(table_name, column_name) for column_name in table.columns]
    value_counts = (
        reduce(DataFrame.union, unpivoted_tables)
        .groupBy("slot", "whole", "real", "text")
        .count()
    )

    # Add a zero count per column so that the columns of empty tables still appear in the result.
    zero_counts = value_counts.sparkSession.range(
        len(table_columns), numPartitions=1
    ).selectExpr("int(id) AS slot", "0L AS count")
    has_value = (
        F.col("whole").isNotNull()
        | F.col("real").isNotNull()
        | F.col("text").isNotNull()
    )
    profile = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(has_value, 0).otherwise(F.col("count"))).alias("null_count"),
            F.sum(F.when(F.trim("text") == "", F.col("count")).otherwise(0)).alias(
                "blank_count"
            ),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.when(has_value, F.col("count")).otherwise(0)).alias("top_count"),
        )
    )
    table_names, column_names = (
        F.get(F.lit(list(names)), F.col("slot")) for names in zip(*table_columns)
    )
    return profile.select(
        table_names.alias("table_name"), column_names.alias("column_name"), "*"
    ).drop("slot")


def _to_profile_struct(column_index: int, value: Column, data_type: DataType) -> Column:
    """Encode a value of any type as a struct with a common schema.

    Numbers and dates use numeric fields, which are faster to group by than strings.
    """
    fields = {
        "whole": F.lit(None).cast("long"),
        "real": F.lit(None).cast("double"),
        "text": F.lit(None).cast("string"),
    }
    if isinstance(data_type, IntegralType):
        fields["whole"] = value.cast("long")
    elif isinstance(data_type, DateType):
        fields["whole"] = F.unix_date(value).cast("long")
    elif isinstance(data_type, DoubleType | FloatType):
        fields["real"] = value.cast("double")
    else:
        fields["text"] = value.cast(StringType())
    return F.struct(
        F.lit(column_index).alias("slot"),
        *(expr.alias(name) for name, expr in fields.items())
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by line ID, keeping one original row per ID and recording the row count in ``copies``.

    All rows with a null ID are kept.
    """
    deduped_lines = (
        lines.filter(F.col("order_line").isNotNull())
        .groupBy("order_line")
        .agg(
            F.max(F.struct(*LINE_PRECEDENCE)).alias("kept"),
            F.count("*").alias("copies"),
        )
        .select("order_line", "kept.*", "copies")
    )
    return (
        lines.filter(F.col("order_line").isNull())
        .withColumn("copies", F.lit(1))
        .unionByName(deduped_lines)
    )


def audit_join_keys(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Find order IDs that the revenue join drops or fans out, with the ``problem`` and affected rows and revenue."""
    combined_rows = lines.select(
        "order_id", "total_price", F.lit(True).alias("is_line")
    ).unionByName(
        orders.select("order_id", F.lit(False).alias("is_line")),
        allowMissingColumns=True,
    )
    key_stats = combined_rows.groupBy("order_id").agg(
        F.count_if(~F.col("is_line")).alias("header_rows"),
        F.count_if("is_line").alias("line_rows"),
        rounded_total(sum_ticks(F.col("total_price"))).alias("line_revenue"),
    )
    problem = (
        F.when(F.col("order_id").isNull(), "null_key")
        .when(F.col("header_rows") == 0, "no_order")
        .when(F.col("line_rows") == 0, "no_lines")
        .when(F.col("header_rows") > 1, "repeated_order")
    )
    audited = key_stats.select(
        "order_id", problem.alias("problem"), "header_rows", "line_rows", "line_revenue"
    )
    return audited.filter(F.col("problem").isNotNull())


def find_unreconciled_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order rows whose stated price, line count or units are null or do not match their line totals."""
    header_totals = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("total_price").alias("stated_price"),
        F.col("num_order_lines").alias("stated_lines"),
        F.col("num_units").alias("stated_units"),
    )
    line_totals = lines.groupBy("order_id").agg(
        sum_ticks(F.col("total_price")).alias("ticks"),
        F.count("*").alias("actual_lines"),
        F.sum("num_units").alias("actual_units"),
    )
    joined = lookup_join(header_totals, line_totals, ["order_id"], "left").fillna(
        0, ["ticks", "actual_lines", "actual_units"]
    )
    is_reconciled = (
        (
            F.abs(to_ticks(F.col("stated_price")) - F.col("ticks"))
            <= PRICE_TOLERANCE * TICKS_PER_UNIT
        )
        & (F.col("stated_lines") == F.col("actual_lines"))
        & (F.col("stated_units") == F.col("actual_units"))
    )
    return joined.filter(~is_reconciled.eqNullSafe(True)).select(
        "order_id",
        "stated_price",
        rounded_total(F.col("ticks")).alias("actual_price"),
        "stated_lines",
        "actual_lines",
        "stated_units",
        "actual_units",
    )


def find_unit_price_outliers(lines: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return lines whose unit price is more than ``factor`` times above or below the product's exact median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_lines = lines.filter(F.col("product_id").isNotNull() & (price > 0)).select(
        "order_line", "product_id", price
    )
    medians = exact_medians(
        priced_lines, ["product_id"], "unit_price"
    ).withColumnRenamed("median", "median_price")
    return (
        counted_lookup_join(
            priced_lines,
            materialize_to_parquet(medians, "median-prices"),
            ["product_id"],
        )
        .filter((price > median * factor) | (price < median / factor))
        .select("order_line", "product_id", price, median)
    )
