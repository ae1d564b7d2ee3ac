"""Data quality jobs over the loaded lines and orders."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import definitions as sql
from orderloom.reports import addresses, quality, refunds
from orderloom.schemas import TABLES
from orderloom.session import create_aggregation_session
from orderloom.sources.tables import (
    read_lines,
    read_orders,
    read_table,
    get_table_bytes,
)

_PROFILED_TABLES = ("order_lines", "order_headers")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blank strings, distinct values and skew in every line and order column, for post-load review."""
    session = create_aggregation_session(
        spark, sum(get_table_bytes(spark, data_dir, name) for name in _PROFILED_TABLES)
    )
    return quality.profile_columns(
        {name: read_table(session, data_dir, name) for name in _PROFILED_TABLES}
    )


COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(*) FILTER (trim(CAST({column} AS VARCHAR), ' ') = '') AS blank_count,
           count(DISTINCT {column}) AS distinct_count,
           coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count
    FROM {table}
    """ for table in _PROFILED_TABLES for column in TABLES[table].names)


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected order lines to one row per line ID."""
    return quality.dedupe_lines(read_lines(spark, data_dir))


DEDUPE_ORDER_LINES_SQL = """
SELECT *, if(order_line IS NULL, 1, count(*) OVER (PARTITION BY order_line)) AS copies FROM order_lines
QUALIFY order_line IS NULL OR 1 = row_number() OVER (
    PARTITION BY order_line
    ORDER BY bill_date DESC NULLS LAST, ship_date DESC NULLS LAST, num_units DESC NULLS LAST,
             total_price DESC NULLS LAST, unit_price DESC NULLS LAST, product_id DESC NULLS LAST,
             order_id DESC NULLS LAST
)
"""


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order IDs whose rows the revenue join silently drops or duplicates."""
    return quality.audit_join_keys(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


JOIN_KEY_AUDIT_SQL = f"""
WITH l AS (SELECT order_id, count(*) AS n, {sql.revenue("total_price")} AS revenue FROM order_lines GROUP BY 1),
     o AS (SELECT order_id, count(*) AS n FROM order_headers GROUP BY 1)
SELECT coalesce(l.order_id, o.order_id) AS order_id,
       CASE WHEN coalesce(l.order_id, o.order_id) IS NULL THEN 'null_key' WHEN o.n IS NULL THEN 'no_order'
            WHEN l.n IS NULL THEN 'no_lines' WHEN o.n > 1 THEN 'repeated_order' END AS problem,
       coalesce(o.n, 0) AS header_rows, coalesce(l.n, 0) AS line_rows, coalesce(revenue, 0) AS line_revenue
FROM l FULL JOIN o ON l.order_id IS NOT DISTINCT FROM o.order_id
WHERE problem IS NOT NULL
"""


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header price, line count or unit count does not match their lines."""
    return quality.find_unreconciled_orders(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


RECONCILE_ORDER_TOTALS_SQL = f"""
WITH actual AS (
    SELECT order_id, sum({sql.to_decimal("total_price")}) AS price, count(*) AS lines, sum(num_units) AS units
    FROM order_lines GROUP BY 1
)
SELECT order_id, total_price AS stated_price, {sql.cents("coalesce(price, 0)")} AS actual_price,
       num_order_lines AS stated_lines, coalesce(lines, 0) AS actual_lines,
       num_units AS stated_units, CAST(coalesce(units, 0) AS BIGINT) AS actual_units
FROM order_headers LEFT JOIN actual USING (order_id)
WHERE order_id IS NOT NULL AND (
    stated_lines IS DISTINCT FROM actual_lines OR stated_units IS DISTINCT FROM actual_units
    OR total_price IS NULL OR abs({sql.to_decimal("total_price")} - coalesce(price, 0)) > 0.005
)
"""


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose total does not match quantity times unit price."""
    return quality.find_mismatched_line_totals(read_lines(spark, data_dir))


LINE_TOTAL_MISMATCHES_SQL = """
SELECT order_line, order_id, num_units, unit_price, total_price, num_units * unit_price AS expected_price
FROM order_lines WHERE abs(total_price - expected_price) > 0.005
"""


def unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 4.0
) -> DataFrame:
    """Find likely mistyped unit prices by comparing each line with its product's median price."""
    return quality.find_unit_price_outliers(read_lines(spark, data_dir), factor)


UNIT_PRICE_OUTLIERS_SQL = """
SELECT order_line, product_id, unit_price, median(unit_price) OVER (PARTITION BY product_id) AS median_price
FROM order_lines WHERE product_id IS NOT NULL AND unit_price > 0
QUALIFY unit_price > 4 * median_price OR unit_price < median_price / 4
"""


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the customer's last purchase of that product, flagging unmatched or excess refunds."""
    return refunds.match_refunds(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


MATCH_REFUNDS_SQL = f"""
WITH pairs AS (
    SELECT row_number() OVER () AS pair, order_line, customer_id, product_id, order_date, l.num_units, unit_price
    FROM {sql.ORDER_LINES_JOIN}
)
SELECT r.order_line, r.customer_id, r.product_id, r.order_date, p.order_line AS purchase_line,
       CAST(r.order_date - p.order_date AS INT) AS days_since,
       CASE WHEN p.order_date IS NULL THEN 'no_purchase' WHEN r.num_units + p.num_units < 0 THEN 'more_units'
            WHEN r.unit_price > p.unit_price THEN 'higher_price' ELSE 'ok' END AS status
FROM pairs r LEFT JOIN (SELECT DISTINCT * EXCLUDE (pair) FROM pairs WHERE num_units > 0) p
    ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.order_date <= r.order_date
WHERE r.num_units < 0
QUALIFY row_number() OVER (
    PARTITION BY r.pair ORDER BY p.order_date DESC, p.order_line DESC, p.num_units DESC, p.unit_price DESC
) = 1
"""


def repair_order_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing cities and states from other orders with the same zip code, to attribute revenue by location."""
    return addresses.repair_addresses(read_orders(spark, data_dir))


REPAIR_ORDER_ADDRESSES_SQL = """
WITH marked AS (
    SELECT *, coalesce(trim(state, ' ') <> '', false) AS has_state, coalesce(trim(city, ' ') <> '', false) AS has_city
    FROM order_headers
), usual AS (
    SELECT zip_code, state AS usual_state, city AS usual_city FROM marked
    WHERE has_state AND has_city AND trim(zip_code, ' ') <> '' GROUP BY zip_code, state, city
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, state, city) = 1
), judged AS (
    SELECT *, CASE WHEN has_state AND has_city THEN 'complete' WHEN usual_city IS NULL THEN 'unknown'
                   WHEN has_state AND state <> usual_state OR has_city AND city <> usual_city THEN 'conflict'
                   ELSE 'filled' END AS outcome
    FROM marked LEFT JOIN usual USING (zip_code)
)
SELECT order_id, zip_code, if(outcome = 'filled', usual_state, state) AS state,
       if(outcome = 'filled', usual_city, city) AS city, outcome
FROM judged
"""
