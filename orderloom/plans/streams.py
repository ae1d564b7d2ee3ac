"""Streaming jobs that read new files from source directories.

Each job stores its tables and checkpoint in ``output_dir``. Without ``every``, it processes the files that
have arrived since its last run and returns the stored result, which suits scheduled runs. With a trigger interval
such as '5 minutes', it runs until stopped. Source files are Parquet unless a job documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import ORDER_CHANGES, ORDER_HEADERS, ORDER_LINES
from orderloom.sources.tables import read_orders
from orderloom.streaming.job import read_parquet_stream
from orderloom.streaming.lines import DistinctLines, OrderShipments, PricedLines
from orderloom.streaming.orders import OrderCompletion, OrderState
from orderloom.streaming.ship_days import MAX_PAUSE_DAYS, ClosedShipDays
from orderloom.streaming.totals import CityRevenue, WeeklyProductRevenue


def stream_priced_files(
    spark: SparkSession, lines_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Price the lines in newly delivered tab-separated files and append them to the output table exactly once."""
    return PricedLines(spark, lines_dir, output_dir).run(every)


def stream_city_revenue(
    spark: SparkSession,
    lines_dir: str,
    output_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update revenue by city from streaming lines joined to the loaded orders."""
    lines = read_parquet_stream(spark, lines_dir, ORDER_LINES)
    return CityRevenue(lines, read_orders(spark, data_dir), output_dir).run(every)


def stream_weekly_product_revenue(
    spark: SparkSession, lines_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Aggregate streaming lines by product and shipping week, updating past weeks when late data arrives."""
    return WeeklyProductRevenue(
        read_parquet_stream(spark, lines_dir, ORDER_LINES), output_dir
    ).run(every)


def stream_distinct_lines(
    spark: SparkSession, lines_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate streaming lines, emitting each once even if it is redelivered."""
    return DistinctLines(
        read_parquet_stream(spark, lines_dir, ORDER_LINES), output_dir
    ).run(every)


def stream_order_shipments(
    spark: SparkSession,
    lines_dir: str,
    orders_dir: str,
    output_dir: str,
    within_days: int = 30,
    every: str | None = None,
) -> DataFrame:
    """Join streaming orders to their streaming lines shipped within ``within_days``, regardless of arrival order."""
    lines = read_parquet_stream(spark, lines_dir, ORDER_LINES)
    orders = read_parquet_stream(spark, orders_dir, ORDER_HEADERS)
    return OrderShipments(lines, orders, output_dir, within_days).run(every)


def stream_order_state(
    spark: SparkSession, changes_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of each changed order's current state from the streaming change log."""
    return OrderState(
        read_parquet_stream(spark, changes_dir, ORDER_CHANGES), output_dir
    ).run(every)


def stream_order_completion(
    spark: SparkSession,
    lines_dir: str,
    output_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Track which loaded orders have fully shipped, based on streaming lines."""
    lines = read_parquet_stream(spark, lines_dir, ORDER_LINES)
    return OrderCompletion(lines, read_orders(spark, data_dir), output_dir).run(every)


def stream_closed_ship_days(
    spark: SparkSession,
    lines_dir: str,
    output_dir: str,
    grace_days: int = 30,
    max_pause_days: int = MAX_PAUSE_DAYS,
    every: str | None = None,
) -> DataFrame:
    """Publish each shipping day's revenue once after a grace period, and quarantine lines that arrive later.

    An outlier line dated more than ``max_pause_days`` after all others is also quarantined and does not close any day.
    """
    lines = read_parquet_stream(spark, lines_dir, ORDER_LINES)
    return ClosedShipDays(lines, output_dir, grace_days, max_pause_days).run(every)
