"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.schemas import ORDER_HEADERS, ORDER_LINES, TABLES

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_test_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_lines_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, ORDER_LINES, rows)


def make_orders_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, ORDER_HEADERS, rows)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write each table round-robin across ``files`` Parquet files and return the data directory.

    Omitted tables are written with no rows.
    """
    for name, schema in TABLES.items():
        for part in range(files):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                schema,
                tables.get(name, [])[part::files],
            )
    return str(data_dir)


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floating-point error."""
    actual = _sort_rows(result.collect() if isinstance(result, DataFrame) else result)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, expect_rows: bool = False
) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
    assert rows or not expect_rows, "The input gives the job nothing to find."
    assert_rows_equal(result, rows)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
