"""Row-level extracts of the loaded lines and orders: previews, samples, filters and projections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.nested import doubled
from orderloom.functions.text import prefix_with_label
from orderloom.operators.order_join import join_lines_to_orders
from orderloom.operators.ranges import explode_range
from orderloom.operators.sampling import sample_by_key
from orderloom.plans import definitions as sql
from orderloom.reports.pricing import SHIP_DAYS, UNIT_LIMIT, is_bulk, ships_on
from orderloom.sources.tables import read_lines, read_orders

# Label prefix for each generated line number.
LINE_NUMBER_LABEL = "here's the value of"


def preview_lines(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary order lines. Spark stops reading once it reaches the limit."""
    return read_lines(spark, data_dir).limit(rows)


def sample_whole_orders(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all lines for a deterministic sample of orders, for testing reports."""
    return sample_by_key(read_lines(spark, data_dir), "order_id", fraction, seed)


def order_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and delivery city of every order row."""
    return read_orders(spark, data_dir).select("order_id", "city")


ORDER_CITIES_SQL = "SELECT order_id, city FROM order_headers"


def unit_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed unit price of each order line, with human-readable column names."""
    display_names = {
        "product_id": "Product",
        "bill_date": "Billed on",
        "unit_price": "Unit price",
    }
    return (
        read_lines(spark, data_dir)
        .select(*display_names)
        .withColumnsRenamed(display_names)
    )


UNIT_PRICE_LIST_SQL = """
SELECT product_id AS "Product", bill_date AS "Billed on", unit_price AS "Unit price" FROM order_lines
"""


def lines_with_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the line ID cast to string, so spreadsheets don't round long IDs."""
    return read_lines(spark, data_dir).withColumn(
        "order_line", F.col("order_line").cast("string")
    )


LINES_WITH_TEXT_IDS_SQL = (
    "SELECT * REPLACE (CAST(order_line AS VARCHAR) AS order_line) FROM order_lines"
)


def line_ship_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the month on which each order line shipped."""
    return read_lines(spark, data_dir).select(
        "order_line", "ship_date", F.dayofmonth("ship_date").alias("ship_day")
    )


LINE_SHIP_DAYS_SQL = "SELECT order_line, ship_date, CAST(day(ship_date) AS INT) AS ship_day FROM order_lines"


def doubled_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's unit count, and twice that count as ``value``."""
    return read_lines(spark, data_dir).select(
        "order_line", "num_units", doubled(F.col("num_units")).alias("value")
    )


DOUBLED_UNITS_SQL = "SELECT order_line, num_units, 2 * CAST(num_units AS BIGINT) AS value FROM order_lines"


def bulk_lines(
    spark: SparkSession, data_dir: str, unit_limit: int = UNIT_LIMIT
) -> DataFrame:
    """Return order lines with more than ``unit_limit`` units."""
    return read_lines(spark, data_dir).filter(is_bulk(unit_limit))


BULK_LINES_SQL = "SELECT * FROM order_lines WHERE num_units > 2"


def lines_shipped_on(
    spark: SparkSession, data_dir: str, ship_days: Sequence[int] = SHIP_DAYS
) -> DataFrame:
    """Return order lines shipped on the given days of any month."""
    return read_lines(spark, data_dir).filter(ships_on(ship_days))


LINES_SHIPPED_ON_SQL = "SELECT * FROM order_lines WHERE day(ship_date) IN (1, 15, 30)"


def lines_priced_between(
    spark: SparkSession, data_dir: str, above: float = 200.0, below: float = 600.0
) -> DataFrame:
    """Return order lines priced strictly between two bounds. The defaults match the lower discount tier."""
    price = F.col("total_price")
    return read_lines(spark, data_dir).filter((price > above) & (price < below))


LINES_PRICED_BETWEEN_SQL = (
    "SELECT * FROM order_lines WHERE total_price > 200 AND total_price < 600"
)


def selected_lines_with_city(
    spark: SparkSession,
    data_dir: str,
    unit_limit: int = UNIT_LIMIT,
    ship_days: Sequence[int] = SHIP_DAYS,
) -> DataFrame:
    """Join bulk lines shipped on the given days to their order's city, producing one row per matching order row."""
    filtered_lines = read_lines(spark, data_dir).filter(
        is_bulk(unit_limit) & ships_on(ship_days)
    )
    return join_lines_to_orders(filtered_lines, order_cities(spark, data_dir)).select(
        *filtered_lines.columns, "city"
    )


SELECTED_LINES_WITH_CITY_SQL = f"""
SELECT l.*, city FROM {sql.ORDER_LINES_JOIN} WHERE l.num_units > 2 AND day(ship_date) IN (1, 15, 30)
"""


def announced_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order row into one labelled row per line number, from 1 to ``num_order_lines``."""
    orders = read_orders(spark, data_dir).select("order_id", "num_order_lines")
    line_numbers = explode_range(orders, "num_order_lines")
    return line_numbers.select(
        "order_id",
        "value",
        prefix_with_label(LINE_NUMBER_LABEL, F.col("value")).alias("label"),
    )


ANNOUNCED_LINE_NUMBERS_SQL = """
SELECT order_id, CAST(n AS INT) AS value, 'here''s the value of ' || n AS label
FROM (SELECT order_id, unnest(generate_series(1, num_order_lines)) AS n FROM order_headers)
"""
