"""Approximate aggregation jobs that accept a small error in exchange for bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import estimates
from orderloom.sources.files import write_table
from orderloom.sources.tables import read_lines, read_orders


def approx_city_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and products per city."""
    return estimates.estimate_city_reach(
        read_lines(spark, data_dir), read_orders(spark, data_dir)
    )


def approx_bill_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the billed amount per order line for each billing month."""
    return estimates.estimate_bill_percentiles(read_lines(spark, data_dir), percents)


def approx_rolling_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a customer sketch per state and month, and estimate trailing 12-month distinct customers from those alone."""
    sketches = estimates.build_monthly_customer_sketches(read_orders(spark, data_dir))
    return estimates.estimate_trailing_year_customers(
        write_table(sketches, "customer-sketches", output_dir, overwrite)
    )
