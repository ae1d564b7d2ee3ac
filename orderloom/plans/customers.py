"""Customer jobs: campaigns, value, retention and households."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import definitions as sql
from orderloom.reports import customers
from orderloom.sources.tables import read_orders, read_table


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and the number of orders, customers and new customers for each campaign."""
    return customers.compute_campaign_performance(read_orders(spark, data_dir))


CAMPAIGN_PERFORMANCE_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id NULLS LAST, campaign_id NULLS LAST
    ) AS number
    FROM order_headers
)
SELECT campaign_id, count(*) AS order_rows, {sql.revenue("total_price")} AS revenue,
       count(DISTINCT customer_id) AS customers,
       count(customer_id) FILTER (number = 1 AND order_date IS NOT NULL) AS new_customers
FROM numbered GROUP BY campaign_id
"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM), and their spend quintile."""
    return customers.compute_customer_value(read_orders(spark, data_dir))


CUSTOMER_VALUE_SQL = f"""
WITH used AS (
    SELECT *, nullif(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), 0) AS gap
    FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), totals AS (
    SELECT customer_id, count(*) AS order_rows, {sql.revenue("total_price")} AS spend,
           CAST((SELECT max(order_date) FROM used) - max(order_date) AS INT) AS recency_days,
           CAST(max(gap) AS INT) AS longest_gap_days
    FROM used GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_fifth FROM totals
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts, grouped by month of first order."""
    return customers.compute_cohort_retention(read_orders(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH used AS (
    SELECT customer_id, order_date, {sql.month("min(order_date) OVER (PARTITION BY customer_id)")} AS cohort_month
    FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM used GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM used JOIN sizes USING (cohort_month) GROUP BY 1, 2, cohort_size
"""


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts into households: connected components over shared email addresses and phone numbers."""
    return customers.resolve_households(
        read_table(spark, data_dir, "customer_profiles")
    )


CUSTOMER_HOUSEHOLDS_SQL = """
WITH RECURSIVE details AS (
    SELECT customer_id, kind, nullif(lower(trim(contact[kind], ' ')), '') AS detail
    FROM (SELECT *, unnest(['email', 'phone']) AS kind FROM customer_profiles)
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM details a JOIN details b USING (kind, detail)
), reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customer_profiles
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = member
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size FROM reach GROUP BY customer_id
"""
