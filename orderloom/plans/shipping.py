"""Shipping jobs: delays, backlog and volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import definitions as sql
from orderloom.reports import shipping
from orderloom.reports.pricing import SHIP_DAYS
from orderloom.sources.tables import from_values, read_lines, read_orders


def shipping_delay_by_state(
    spark: SparkSession, data_dir: str, late_after_days: int = shipping.LATE_AFTER_DAYS
) -> DataFrame:
    """Compute order-to-ship delay statistics for each state."""
    return shipping.compute_delays_by_state(
        read_lines(spark, data_dir), read_orders(spark, data_dir), late_after_days
    )


SHIPPING_DELAY_BY_STATE_SQL = f"""
WITH delays AS (
    SELECT state, CAST(ship_date - order_date AS INT) AS delay FROM {sql.ORDER_LINES_JOIN} WHERE delay IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY state ORDER BY delay) AS reached, count(*) OVER (PARTITION BY state) AS n
    FROM delays
)
SELECT state, count(*) AS line_count, avg(delay) AS mean_days,
       min(delay) FILTER (100 * reached >= 50 * n) AS median_days,
       min(delay) FILTER (100 * reached >= 95 * n) AS p95_days,
       avg(CAST(delay > 7 AS INT)) AS late_share
FROM ranked GROUP BY state
"""


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of lines ordered but not yet shipped on each calendar day."""
    return shipping.compute_daily_backlog(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


DAILY_BACKLOG_SQL = f"""
WITH pairs AS (
    SELECT order_date, coalesce(ship_date, DATE 'infinity') AS ship_date, l.total_price
    FROM {sql.ORDER_LINES_JOIN} WHERE order_date IS NOT NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM pairs
)
SELECT day, count(order_date) AS open_lines, {sql.revenue("total_price")} AS open_value
FROM calendar LEFT JOIN pairs ON order_date <= day AND ship_date > day
GROUP BY day
"""


def lines_per_ship_day(
    spark: SparkSession, data_dir: str, ship_days: Sequence[int] = SHIP_DAYS
) -> DataFrame:
    """Count the lines shipped on each day of the month in ``ship_days``."""
    return shipping.count_lines_per_ship_day(
        read_lines(spark, data_dir), from_values(spark, ship_days, "int")
    )


LINES_PER_SHIP_DAY_SQL = """
SELECT value, count(ship_date) AS line_count
FROM (VALUES (1), (15), (30)) days(value) LEFT JOIN order_lines ON day(ship_date) = value
GROUP BY value
"""
