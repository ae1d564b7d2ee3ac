"""File export jobs. Each overwrites its entire target and builds its result by reading the output back."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import rounded_total, to_ticks
from orderloom.operators.skew import (
    skew_join,
    merge_skewed_keys,
    find_skewed_keys,
    compute_salt,
)
from orderloom.plans import definitions as sql
from orderloom.plans.revenue import LOADED_CITY_REVENUE_SQL
from orderloom.reports import revenue
from orderloom.schemas import ORDER_HEADERS, ORDER_LINES
from orderloom.session import get_shuffle_partitions
from orderloom.sources.delivered import read_delivered
from orderloom.sources.files import (
    read_partitioned_csv,
    count_rows_per_file,
    write_columnar,
    write_partitioned_csv,
)
from orderloom.sources.tables import read_lines, read_orders
from orderloom.workspace import new_scratch_path


def export_datasets(
    spark: SparkSession,
    lines_path: str,
    orders_path: str,
    output_dir: str,
    files: int = 2,
) -> DataFrame:
    """Read delivered files, then export revenue as CSV partitioned by city and all order lines as ORC and Parquet.

    Returns a control total for each city in ``csv`` and one each for ``orc`` and ``parquet``. The lines
    are split across ``files`` files, each written by one task, so increase it for larger deliveries.
    The text is parsed only once: the other two exports run concurrently from the Parquet output.
    """
    lines = read_delivered(spark, lines_path, ORDER_LINES)
    orders = read_delivered(spark, orders_path, ORDER_HEADERS)
    parquet_df = write_columnar(lines, f"{output_dir}/parquet", "parquet", files)
    with ThreadPoolExecutor() as pool:
        write = inheritable_thread_target(spark)(write_columnar)
        orc_future = pool.submit(write, parquet_df, f"{output_dir}/orc", "orc", files)
        csv_df = _export_city_revenue(parquet_df, orders, f"{output_dir}/csv")

    def compute_control_total(dataset: str, df: DataFrame) -> DataFrame:
        total = rounded_total(F.sum(to_ticks(F.col("total_price"))))
        return df.agg(F.lit(dataset), F.lit(None).cast("string"), F.count("*"), total)

    city_totals = csv_df.select(
        F.lit("csv").alias("dataset"), "City", F.lit(1).alias("row_count"), "TotalPrice"
    )
    return city_totals.union(compute_control_total("orc", orc_future.result())).union(
        compute_control_total("parquet", parquet_df)
    )


def export_city_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export city revenue from the loaded tables as CSV, partitioned by city."""
    path = output_dir or new_scratch_path(spark, "city-revenue")
    return _export_city_revenue(
        read_lines(spark, data_dir), read_orders(spark, data_dir), path
    )


EXPORT_CITY_REVENUE_SQL = (
    f"SELECT nullif(City, '') AS City, TotalPrice FROM ({LOADED_CITY_REVENUE_SQL})"
)


def export_lines_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export order lines as CSV, with one partition per city regardless of size. Empty and null cities share one."""
    path = output_dir or new_scratch_path(spark, "lines-by-city")
    join_keys = ["order_id"]
    lines = read_lines(spark, data_dir).dropna(subset=join_keys)
    cities = (
        read_orders(spark, data_dir).dropna(subset=join_keys).select("order_id", "city")
    )
    line_skew, order_skew = find_skewed_keys(join_keys, lines, cities)
    joined = skew_join(lines, cities, join_keys, (line_skew, order_skew)).select(
        *lines.columns, "city"
    )
    write_partitioned_csv(
        joined,
        path,
        "city",
        compute_salt(joined, join_keys, merge_skewed_keys(line_skew, order_skew)),
    )
    return read_partitioned_csv(spark, path, joined.schema, "city")


EXPORT_LINES_BY_CITY_SQL = (
    f"SELECT l.*, nullif(city, '') AS city FROM {sql.ORDER_LINES_JOIN}"
)


def export_lines_as_orc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the loaded order lines as ORC."""
    return write_columnar(
        read_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "lines-orc"),
        "orc",
    )


def export_lines_as_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the loaded order lines as Parquet."""
    return write_columnar(
        read_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "lines-parquet"),
        "parquet",
    )


EXPORT_LINES_AS_ORC_SQL = EXPORT_LINES_AS_PARQUET_SQL = "SELECT * FROM order_lines"


def export_lines_in_even_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export the loaded order lines as evenly sized Parquet files, and return the row count of each file.

    Writes one file per shuffle partition by default.
    """
    path = output_dir or new_scratch_path(spark, "even-files")
    return count_rows_per_file(
        write_columnar(
            read_lines(spark, data_dir),
            path,
            "parquet",
            files or get_shuffle_partitions(spark),
        )
    )


def _export_city_revenue(lines: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    report = revenue.sum_by_city(lines, orders)
    write_partitioned_csv(report, path, "City")
    return read_partitioned_csv(report.sparkSession, path, report.schema, "City")
