"""Jobs that apply the order system's change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.changes import split_by_receipt_time
from orderloom.plans import definitions as sql
from orderloom.reports.history import order_versions
from orderloom.schemas import ORDER_HEADERS
from orderloom.sources.files import write_table
from orderloom.sources.tables import read_lines, read_orders, read_table
from orderloom.upkeep.city_report import CityReport
from orderloom.upkeep.order_table import OrderTable
from orderloom.workspace import new_scratch_path


def merge_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change log into the stored order table, in batches by receipt time.

    The initial load happens only on the first run. An interrupted run can safely be retried.
    """
    table = OrderTable(spark, output_dir or new_scratch_path(spark, "order-table"))
    table.load(read_orders(spark, data_dir))
    for batch in split_by_receipt_time(
        read_table(spark, data_dir, "order_changes"), batches
    ):
        table.apply(batch)
    return table.read()


MERGE_ORDER_CHANGES_SQL = f"""
SELECT * FROM order_headers ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT {", ".join(ORDER_HEADERS.names)} FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
"""


def order_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a table of order versions with their validity intervals (SCD Type 2)."""
    versions = order_versions(read_table(spark, data_dir, "order_changes"))
    return write_table(versions, "order-versions", output_dir, overwrite)


ORDER_VERSION_HISTORY_SQL = """
SELECT change_id, order_id, CAST(count(*) FILTER (change_type <> 'delete') OVER log AS INT) AS version,
       changed_at AS valid_from, lead(changed_at) OVER log AS valid_to, city, state, total_price
FROM (SELECT DISTINCT * FROM order_changes)
WINDOW log AS (PARTITION BY order_id ORDER BY changed_at, change_id)
QUALIFY change_type <> 'delete'
"""


def refresh_city_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored city report for moved and cancelled orders, and return the revenue before and after."""
    path = output_dir or new_scratch_path(spark, "city-report")
    report = CityReport(read_lines(spark, data_dir), read_orders(spark, data_dir), path)
    report.refresh(read_table(spark, data_dir, "order_changes"))
    before = report.read(version=0).withColumnRenamed("revenue", "revenue_before")
    after = report.read().withColumnRenamed("revenue", "revenue_after")
    agg_exprs = (
        F.coalesce(F.max(name), F.lit(0.0)).alias(name)
        for name in ("revenue_before", "revenue_after")
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("city")
        .agg(*agg_exprs)
    )


REFRESH_CITY_REVENUE_SQL = f"""
WITH orders_twice AS (
    SELECT order_id, city, false AS changed FROM order_headers
    UNION ALL
    SELECT order_id, city, true FROM ({MERGE_ORDER_CHANGES_SQL})
)
SELECT city, {sql.revenue("if(changed, 0, total_price)")} AS revenue_before,
       {sql.revenue("if(changed, total_price, 0)")} AS revenue_after
FROM order_lines JOIN orders_twice USING (order_id) GROUP BY city
"""
