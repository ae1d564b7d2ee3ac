"""Jobs on the session's catalog: typed warehouse tables, and SQL over named views."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.skew import SALT_COLUMN, find_skewed_keys, salt_join_inputs
from orderloom.plans import definitions as sql
from orderloom.plans.pricing import PRICED_LINES_SQL
from orderloom.reports.pricing import is_bulk, price_sheet, ships_on
from orderloom.reports.revenue import sum_by_city
from orderloom.schemas import ORDER_HEADERS, ORDER_LINES
from orderloom.sources.catalog import (
    register_existing_tables,
    create_table,
    query_views,
    overwrite_table,
    to_warehouse_schema,
)
from orderloom.sources.delivered import read_delivered
from orderloom.sources.tables import read_lines, read_orders, read_table
from orderloom.upkeep.sales_mart import SalesMart
from orderloom.workspace import new_scratch_path

_log = logging.getLogger(__name__)


def load_order_lines_table(
    spark: SparkSession,
    path: str,
    table: str = "order_lines",
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the order lines warehouse table from delivered files, creating it if it does not exist.

    If the lines and orders tables are created with the same number of ``buckets``, they join without a shuffle.
    """
    return _load_table(
        read_delivered(spark, path, ORDER_LINES), table, location, buckets
    )


def load_orders_table(
    spark: SparkSession,
    path: str,
    table: str = "orders",
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the orders warehouse table from delivered files, creating it if it does not exist."""
    return _load_table(
        read_delivered(spark, path, ORDER_HEADERS), table, location, buckets
    )


def warehouse_city_revenue(
    spark: SparkSession, lines_table: str = "order_lines", orders_table: str = "orders"
) -> DataFrame:
    """Sum revenue by city from the warehouse tables."""
    register_existing_tables(spark)
    return sum_by_city(spark.table(lines_table), spark.table(orders_table))


def publish_lines(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite a typed warehouse table with the loaded lines. Defaults to a new scratch table."""
    return _publish_table(read_lines(spark, data_dir), table)


PUBLISH_LINES_SQL = """
SELECT * REPLACE (CAST(ship_date AS TIMESTAMP) AS ship_date, CAST(bill_date AS TIMESTAMP) AS bill_date) FROM order_lines
"""


def publish_orders(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite a typed warehouse table with the loaded orders. Defaults to a new scratch table."""
    return _publish_table(read_orders(spark, data_dir), table)


PUBLISH_ORDERS_SQL = (
    "SELECT * REPLACE (CAST(order_date AS TIMESTAMP) AS order_date) FROM order_headers"
)


def build_sales_mart(
    spark: SparkSession, data_dir: str, name: str = "sales"
) -> DataFrame:
    """Rebuild the warehouse's sales star schema and return its facts joined to the customer and place dimensions.

    The tables are ``<name>_facts``, ``<name>_customers`` and ``<name>_places``. Rebuilds preserve surrogate keys.
    """
    mart = SalesMart(spark, name)
    profiles = read_table(spark, data_dir, "customer_profiles")
    mart.rebuild(read_lines(spark, data_dir), read_orders(spark, data_dir), profiles)
    return mart.read()


# The mart's rows without their surrogate keys, whose values depend on earlier builds.
SALES_WITHOUT_KEYS_SQL = """
SELECT order_line, order_id, product_id, l.total_price, order_date, customer_id, account_kind, state, city, zip_code
FROM order_lines l LEFT JOIN (
    FROM order_headers QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_date DESC, customer_id DESC, state DESC, city DESC, zip_code DESC
    ) = 1
) USING (order_id) LEFT JOIN customer_profiles USING (customer_id)
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the loaded lines and orders tables."""
    line_counts, order_counts = (
        read_table(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in ("order_lines", "order_headers")
    )
    return line_counts.union(order_counts)


ROW_COUNTS_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 'order_headers', count(*) FROM order_headers
"""


def run_sql(spark: SparkSession, text: str, data_dir: str | None = None) -> DataFrame:
    """Run a Spark SQL statement against the warehouse tables.

    If ``data_dir`` is given, its tables are also available as the views ``loaded_lines`` and ``loaded_orders``.
    """
    register_existing_tables(spark)
    if data_dir is None:
        return spark.sql(text)
    lines = read_lines(spark, data_dir)
    orders = read_orders(spark, data_dir)
    return query_views(spark, text, loaded_lines=lines, loaded_orders=orders)


def lines_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to the city of every matching order row in SQL, salting skewed order IDs."""
    join_keys = ["order_id"]
    lines = read_lines(spark, data_dir).dropna(subset=join_keys)
    cities = (
        read_orders(spark, data_dir).dropna(subset=join_keys).select("order_id", "city")
    )
    lines, cities = salt_join_inputs(
        lines, cities, join_keys, *find_skewed_keys(join_keys, lines, cities)
    )
    query = f"""
        SELECT l.* EXCEPT ({SALT_COLUMN}), o.city
        FROM salted_lines l INNER JOIN salted_cities o ON l.order_id = o.order_id AND l.{SALT_COLUMN} = o.{SALT_COLUMN}
    """
    return query_views(spark, query, salted_lines=lines, salted_cities=cities)


LINES_WITH_CITY_SQL = f"SELECT l.*, city FROM {sql.ORDER_LINES_JOIN}"


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded order rows by order date, for reconciliation against the remote database's control totals."""
    query = "SELECT order_date, COUNT(*) AS order_rows FROM loaded_orders GROUP BY order_date"
    return query_views(spark, query, loaded_orders=read_orders(spark, data_dir))


DAILY_ORDERS_SQL = (
    "SELECT order_date, count(*) AS order_rows FROM order_headers GROUP BY 1"
)


def price_sheet_view(
    spark: SparkSession, data_dir: str, view: str = "price_sheet"
) -> DataFrame:
    """Create or replace a temp view of the price sheet for lines matching the default filters, and return it."""
    price_sheet(
        read_lines(spark, data_dir).filter(is_bulk() & ships_on())
    ).createOrReplaceTempView(view)
    return spark.table(view)


PRICE_SHEET_VIEW_SQL = (
    f"{PRICED_LINES_SQL} WHERE num_units > 2 AND day(ship_date) IN (1, 15, 30)"
)


def _publish_table(df: DataFrame, table: str | None) -> DataFrame:
    if table:
        return _load_table(df, table)
    return _load_table(
        df, f"scratch_{uuid.uuid4().hex}", new_scratch_path(df.sparkSession, "table")
    )


def _load_table(
    df: DataFrame, table: str, location: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Create the table if needed, overwrite it with ``df``, log the row count and return the table."""
    create_table(
        df.sparkSession, table, to_warehouse_schema(df.schema), location, buckets
    )
    row_count = overwrite_table(df, table)
    _log.info("Table %s holds %d rows after the load.", table, row_count)
    return df.sparkSession.table(table)
