"""Jobs that scan files and maintain an order line dataset partitioned by ship month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import ORDER_LINES
from orderloom.sources.delivered import read_delivered
from orderloom.sources.tables import read_lines
from orderloom.upkeep.ship_months import ShipMonthDataset


def scan_orc(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the ORC files matching a glob pattern, using their embedded schema."""
    return spark.read.orc(pattern)


def scan_parquet(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the Parquet files matching a glob pattern, using their embedded schema."""
    return spark.read.parquet(pattern)


def scan_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered order line files into typed rows, parsed as they would be during a load."""
    return read_delivered(spark, path, ORDER_LINES)


def store_ship_months(
    spark: SparkSession, data_dir: str, dataset_dir: str
) -> DataFrame:
    """Write the loaded order lines partitioned by ship month, and return monthly totals."""
    dataset = ShipMonthDataset(spark, dataset_dir)
    dataset.store(read_lines(spark, data_dir))
    return dataset.totals()


def replace_ship_month(
    spark: SparkSession, dataset_dir: str, month: date, correction_path: str
) -> DataFrame:
    """Overwrite one month's partition with corrected lines from a Parquet dataset, and return monthly totals."""
    dataset = ShipMonthDataset(spark, dataset_dir)
    dataset.replace_month(
        month, spark.read.schema(ORDER_LINES).parquet(correction_path)
    )
    return dataset.totals()


def compact_line_dataset(
    spark: SparkSession, dataset_dir: str, max_rows: int = 1_000_000
) -> DataFrame:
    """Compact the ship month partitions' small files in place, and return each month's totals and file layout."""
    dataset = ShipMonthDataset(spark, dataset_dir)
    dataset.compact(max_rows)
    return dataset.layout()
