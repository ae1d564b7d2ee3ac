"""Helpers for tables and views in the session catalog."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from orderloom.sources.files import prepare_for_overwrite
from orderloom.workspace import resolve_hadoop_path


def to_warehouse_schema(schema: StructType) -> StructType:
    """Convert date fields to timestamps, since the warehouse stores dates as midnight timestamps."""
    return StructType(
        [
            (
                StructField(field.name, TimestampNTZType())
                if field.dataType == DateType()
                else field
            )
            for field in schema
        ]
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str | None = None,
    num_buckets: int | None = None,
) -> None:
    """Create a persistent Parquet table if it does not exist, at ``location`` or in its database directory.

    Data left there by an earlier session becomes part of the table, so it persists even without a metastore.

    Lines and orders bucketed by order ID with the same ``num_buckets`` join without a shuffle. This puts all rows
    of an order in one task, so avoid bucketing skewed tables where one order can be a large share of the rows.
    """
    if spark.catalog.tableExists(name) and not spark.catalog.getTable(name).isTemporary:
        return
    fs, table_dir = resolve_hadoop_path(
        spark, location or get_default_location(spark, name)
    )
    fs.mkdirs(table_dir)
    bucket_clause = (
        f"CLUSTERED BY (order_id) INTO {num_buckets:d} BUCKETS" if num_buckets else ""
    )
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {bucket_clause}"
    spark.sql(
        f"{statement} LOCATION :folder", {"name": name, "folder": table_dir.toString()}
    )


def get_default_location(spark: SparkSession, name: str) -> str:
    """Return a table's default location, which is the same for all sessions that share the warehouse."""
    database, _, table = name.lower().replace("`", "").rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table}"


def register_existing_tables(spark: SparkSession) -> None:
    """Register the tables that earlier sessions wrote to their default locations."""
    registered_tables = {row.tableName for row in spark.sql("SHOW TABLES").collect()}
    fs, pattern = resolve_hadoop_path(
        spark, f"{get_default_location(spark, '*')}/_SUCCESS"
    )
    for marker in fs.globStatus(pattern) or []:
        table_dir = marker.getPath().getParent()
        is_table = table_dir.getName().isidentifier() and fs.globStatus(
            table_dir.suffix("/*.parquet")
        )
        if is_table and table_dir.getName() not in registered_tables:
            spark.catalog.createTable(
                table_dir.getName(), table_dir.toString(), "parquet"
            )


def overwrite_table(df: DataFrame, name: str) -> int:
    """Overwrite a table with ``df``, cast to the table's schema, and return the new row count."""
    spark = df.sparkSession
    description = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    metadata = json.loads(description.first()[0])
    df = df.select(
        *(F.col(field.name).cast(field.dataType) for field in spark.table(name).schema)
    )
    if "num_buckets" in metadata:
        # Repartition by bucket, or every task would write a file for every bucket.
        df = df.repartition(metadata["num_buckets"], *metadata["bucket_columns"])
    prepare_for_overwrite(df, metadata["location"]).write.insertInto(
        name, overwrite=True
    )
    return spark.table(name).count()


def query_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Create or replace a temporary view for each DataFrame, then run the SQL query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
