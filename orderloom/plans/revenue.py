"""Revenue jobs over delivered files and loaded tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import definitions as sql
from orderloom.reports import revenue
from orderloom.reports.pricing import SHIP_DAYS, UNIT_LIMIT
from orderloom.schemas import ORDER_HEADERS, ORDER_LINES
from orderloom.sources.delivered import read_delivered
from orderloom.sources.tables import read_lines, read_orders


def city_revenue(spark: SparkSession, lines_path: str, orders_path: str) -> DataFrame:
    """Sum revenue by city from the delivered line and order files."""
    lines = read_delivered(spark, lines_path, ORDER_LINES)
    orders = read_delivered(spark, orders_path, ORDER_HEADERS)
    return revenue.sum_by_city(lines, orders)


def filtered_city_revenue(
    spark: SparkSession,
    lines_path: str,
    orders_path: str,
    unit_limit: int = UNIT_LIMIT,
    ship_days: Sequence[int] = SHIP_DAYS,
) -> DataFrame:
    """Sum revenue by city for delivered lines with more than ``unit_limit`` units that shipped on ``ship_days``."""
    lines = read_delivered(spark, lines_path, ORDER_LINES)
    orders = read_delivered(spark, orders_path, ORDER_HEADERS)
    return revenue.sum_filtered_by_city(lines, orders, unit_limit, ship_days)


def loaded_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by city from the loaded tables, then round to cents."""
    return revenue.sum_by_city(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


LOADED_CITY_REVENUE_SQL = f"""
SELECT city AS City, {sql.cents(f"sum({sql.to_decimal('l.total_price')})")} AS TotalPrice
FROM {sql.ORDER_LINES_JOIN} GROUP BY 1
"""


def unrounded_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by city from the loaded tables without rounding to cents."""
    return revenue.sum_unrounded_by_city(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


UNROUNDED_CITY_REVENUE_SQL = f"""
SELECT city AS City, CAST(sum({sql.to_decimal("l.total_price")}) AS DOUBLE) AS TotalPrice FROM {sql.ORDER_LINES_JOIN} GROUP BY 1
"""


def city_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the value of the loaded orders by state and city, using the same formula as the remote database's report."""
    return revenue.sum_order_value_by_city(read_orders(spark, data_dir))


CITY_ORDER_VALUE_SQL = """
SELECT state, city, sum(round(num_units * total_price)) AS totalValue FROM order_headers GROUP BY 1, 2
"""


def city_revenue_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by state and city after normalizing case and spacing."""
    return revenue.sum_by_normalized_city(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


CITY_REVENUE_CLEANED_SQL = f"""
SELECT upper(nullif(regexp_replace(trim(state, ' '), ' +', ' ', 'g'), '')) AS state_key,
       lower(nullif(regexp_replace(trim(city, ' '), ' +', ' ', 'g'), '')) AS city_key,
       count(DISTINCT city) AS spellings,
       {sql.revenue("l.total_price")} AS revenue
FROM {sql.ORDER_LINES_JOIN} GROUP BY 1, 2
"""


def rounding_gap_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's revenue under the three rounding methods to explain discrepancies between reports."""
    return revenue.compare_rounding_methods(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


ROUNDING_GAP_BY_CITY_SQL = f"""
WITH prices AS (SELECT city, coalesce({sql.to_decimal("l.total_price")}, 0) AS price FROM {sql.ORDER_LINES_JOIN})
SELECT city,
       {sql.cents("sum(price)")} AS sum_then_cents,
       {sql.cents("sum(round(price, 2))")} AS cents_then_sum,
       {sql.cents("sum(round(price))")} AS whole_then_sum
FROM prices GROUP BY city
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and order counts by city, with state subtotals and a grand total."""
    return revenue.compute_rollup(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


REVENUE_ROLLUP_SQL = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level, state, city,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, {sql.revenue("l.total_price")} AS revenue
FROM {sql.ORDER_LINES_JOIN} GROUP BY ROLLUP (state, city)
"""


def state_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly revenue month over month and year over year."""
    return revenue.compute_monthly_growth(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


STATE_MONTHLY_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT state, {sql.month("order_date")} AS order_month, {sql.revenue("l.total_price")} AS revenue
    FROM {sql.ORDER_LINES_JOIN} WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT n.*, m.revenue AS previous_month, y.revenue AS previous_year,
       CASE WHEN y.revenue > 0 THEN n.revenue / y.revenue END AS year_ratio
FROM monthly n
LEFT JOIN monthly m ON m.state IS NOT DISTINCT FROM n.state AND m.order_month = n.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.state IS NOT DISTINCT FROM n.state AND y.order_month = n.order_month - INTERVAL 12 MONTH
"""


def rolling_city_revenue(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute each city's revenue by ship date, with a rolling sum over ``days`` days and a running total."""
    return revenue.compute_rolling_by_city(
        read_lines(spark, data_dir), read_orders(spark, data_dir), days
    )


ROLLING_CITY_REVENUE_SQL = f"""
WITH daily AS (
    SELECT city, ship_date, coalesce(sum({sql.to_decimal("l.total_price")}), 0) AS amount
    FROM {sql.ORDER_LINES_JOIN} WHERE ship_date IS NOT NULL GROUP BY 1, 2
)
SELECT city, ship_date, {sql.cents("amount")} AS day_revenue,
       {sql.cents("sum(amount) OVER (days RANGE INTERVAL 27 DAYS PRECEDING)")} AS revenue_28d,
       {sql.cents("sum(amount) OVER days")} AS revenue_to_date
FROM daily WINDOW days AS (PARTITION BY city ORDER BY ship_date)
"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order value by payment type for each state and year."""
    return revenue.compute_payment_mix(read_orders(spark, data_dir))


PAYMENT_MIX_SQL = f"""
WITH paid AS (SELECT *, lower(trim(payment_type, ' ')) AS kind FROM order_headers)
SELECT state, CAST(year(order_date) AS INT) AS order_year,
       {sql.revenue("if(kind = 'card', total_price, 0)")} AS card,
       {sql.revenue("if(kind = 'debit', total_price, 0)")} AS debit,
       {sql.revenue("if(kind = 'wallet', total_price, 0)")} AS wallet,
       {sql.revenue("if(kind = 'transfer', total_price, 0)")} AS transfer,
       {sql.revenue("if(kind IN ('card', 'debit', 'wallet', 'transfer'), 0, total_price)")} AS other
FROM paid GROUP BY 1, 2
"""
