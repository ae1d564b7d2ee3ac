"""Product jobs: best sellers, prices and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.baskets import Baskets
from orderloom.plans import definitions as sql
from orderloom.reports import products
from orderloom.sources.tables import read_lines, read_orders

_BASKET_ITEMS_SQL = "SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id NOTNULL AND product_id NOTNULL"


def top_products_per_city(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top products by revenue in each city."""
    return products.get_top_products_per_city(
        read_lines(spark, data_dir), read_orders(spark, data_dir), top
    )


TOP_PRODUCTS_PER_CITY_SQL = f"""
WITH totals AS (
    SELECT city, product_id, {sql.revenue("l.total_price")} AS revenue, count(*) AS line_count
    FROM {sql.ORDER_LINES_JOIN} WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product_id) AS INT) AS rank,
       product_id, revenue, line_count
FROM totals QUALIFY rank <= 5
"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return products.classify_by_revenue(read_lines(spark, data_dir))


PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH totals AS (
    SELECT product_id, round(sum({sql.to_decimal("total_price")}), 2) AS amount
    FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1 HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(amount) OVER best AS reached, sum(amount) OVER () AS total
    FROM totals WINDOW best AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, CAST(amount AS DOUBLE) AS revenue, rank, reached / total AS cumulative_share,
       CASE WHEN 100 * (reached - amount) < 80 * total THEN 'A'
            WHEN 100 * (reached - amount) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
"""


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history from its billed lines as periods of constant price."""
    return products.build_price_history(read_lines(spark, data_dir))


PRODUCT_PRICE_PERIODS_SQL = """
WITH daily AS (
    SELECT product_id, bill_date, unit_price FROM order_lines
    WHERE product_id IS NOT NULL AND bill_date IS NOT NULL AND unit_price > 0 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, bill_date ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY bill_date)
            - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY bill_date) AS run
    FROM daily
)
SELECT product_id, min(bill_date) AS first_day, max(bill_date) AS last_day, unit_price, count(*) AS billed_days
FROM runs GROUP BY product_id, unit_price, run
"""


def price_elasticity(
    spark: SparkSession, data_dir: str, min_lines: int = 30
) -> DataFrame:
    """Estimate each product's price elasticity from the quantity and unit price of its lines."""
    return products.estimate_price_elasticity(read_lines(spark, data_dir), min_lines)


PRICE_ELASTICITY_SQL = """
SELECT product_id, count(*) AS line_count,
       round(regr_slope(ln(num_units), ln(unit_price)), 6) AS elasticity,
       round(regr_intercept(ln(num_units), ln(unit_price)), 6) AS intercept
FROM order_lines
WHERE product_id IS NOT NULL AND unit_price > 0 AND num_units > 0 AND abs(total_price - num_units * unit_price) <= 0.005
GROUP BY product_id HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 2
"""


def product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of products that are frequently bought together, with their lift."""
    return products.find_frequent_pairs(
        Baskets.of(read_lines(spark, data_dir)), min_baskets
    )


PRODUCT_PAIRS_SQL = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM ({_BASKET_ITEMS_SQL}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.holders, b.holders HAVING count(*) >= 3
"""


def product_centrality(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.compute_centrality(
        Baskets.of(read_lines(spark, data_dir)), steps, damping
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more products as bundle candidates."""
    return products.find_bundle_candidates(read_lines(spark, data_dir), min_baskets)


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE items AS ({_BASKET_ITEMS_SQL}),
needed AS (SELECT greatest(5, ceil(count(DISTINCT order_id) / 1000)) AS baskets FROM items),
held(order_id, members) AS (
    SELECT order_id, [product_id] FROM items
    UNION ALL
    SELECT order_id, list_append(members, product_id) AS extended FROM held JOIN items USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY extended) >= (SELECT baskets FROM needed)
)
SELECT array_to_string(members, ',') AS products, CAST(len(members) AS INT) AS set_size, count(*) AS baskets
FROM held WHERE len(members) >= 2 GROUP BY members
"""
