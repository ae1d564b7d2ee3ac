"""Readers for the business tables in a data directory, and a helper to build small DataFrames from lists."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import TABLES
from orderloom.workspace import resolve_hadoop_path

_ELEMENT_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def get_table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes, without opening them."""
    fs, pattern = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(pattern) or []
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines table."""
    return read_table(spark, data_dir, "order_lines")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order headers table."""
    return read_table(spark, data_dir, "order_headers")


def from_values(spark: SparkSession, values: Sequence, element_type: str) -> DataFrame:
    """Create a DataFrame with one row per element and a single ``value`` column of type 'int', 'bigint' or 'string'."""
    return spark.createDataFrame(
        pa.table({"value": pa.array(values, _ELEMENT_TYPES[element_type])})
    )
