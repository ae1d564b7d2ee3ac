"""Readers and writers for plain text, ORC, Parquet and partitioned datasets."""

import re
from contextlib import AbstractContextManager
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from orderloom.operators.skew import lookup_join
from orderloom.schemas import record
from orderloom.session import BATCH_BYTES, limit_listing_parallelism, scoped_settings
from orderloom.workspace import (
    checkpoint_reliably,
    exists,
    resolve_hadoop_path,
    materialize_to_parquet,
)

# CSV exports are semicolon-delimited, include a header, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The name length limit of common file systems, the characters Spark percent-encodes, and its null partition name.
_MAX_DIR_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_HASHED_NAME_PREFIX = "~sha256-"
_FULL_NAMES_DIR = "_full_names"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` recursively, with one row per line in the ``value`` column."""
    return spark.read.text(path, recursiveFileLookup=True)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with recursive lookup and a bounded micro-batch size.

    ``maxFileAge`` is raised because by default Spark skips incoming files over a week older than the newest one.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=BATCH_BYTES.of(spark),
        maxFileAge="36500d",
    )


def write_columnar(
    rows: DataFrame, path: str, file_format: str, files: int | None = None
) -> DataFrame:
    """Overwrite ``path`` with 'orc' or 'parquet' files and return the written dataset.

    The rows are repartitioned evenly into ``files`` files. If None, each task writes its own file without a shuffle.
    """
    output_df = rows if files is None else rows.repartition(files)
    prepare_for_overwrite(output_df, path).write.save(
        path, format=file_format, mode="overwrite"
    )
    return rows.sparkSession.read.load(path, format=file_format, schema=rows.schema)


def write_table(
    rows: DataFrame, label: str, path: str | None, overwrite: bool
) -> DataFrame:
    """Write and return a Parquet table at ``path`` (must be new unless ``overwrite`` is set) or a scratch location."""
    return (
        write_columnar(rows, path, "parquet")
        if path and overwrite
        else materialize_to_parquet(rows, label, path)
    )


def write_partitioned_csv(
    rows: DataFrame, path: str, column: str, salt: Column | None = None
) -> None:
    """Overwrite ``path`` with CSV partitioned by the string ``column``. Empty strings and nulls share a partition.

    Partition values are stored only in directory names. A value that is not valid in a directory name is
    replaced by its hash, and the original is saved in the dataset's ``_full_names`` subdirectory.
    """
    value = F.col(column)
    is_valid = _is_valid_partition_value(column)
    output_df = _rebalance_by_partition(rows, column, salt).withColumn(
        column, F.when(is_valid, value).otherwise(_hash_partition_value(value))
    )
    # A null in a single-column file would produce a blank line, which readers skip.
    options = _CSV_OPTIONS | {
        "nullValue": '""' if len(rows.columns) == 2 else "",
        "partitionOverwriteMode": "static",
    }
    with _limit_partition_coalescing(rows.sparkSession):
        prepare_for_overwrite(output_df, path).write.save(
            path, "csv", "overwrite", column, **options
        )
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    fs, hashed_pattern = resolve_hadoop_path(
        rows.sparkSession, f"{escaped_path}/{column}={_HASHED_NAME_PREFIX}*"
    )
    if fs.globStatus(hashed_pattern):
        hash_lookup = (
            rows.filter(~is_valid)
            .select(_hash_partition_value(value).alias(column), value.alias("in_full"))
            .distinct()
        )
        hash_lookup.write.json(f"{path}/{_FULL_NAMES_DIR}/{column}")


def read_partitioned_csv(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DataFrame:
    """Read the output of :func:`write_partitioned_csv`. The schema keeps partition values like ``0042`` as strings."""
    rows = _read_partitioned(spark, path, schema, "csv", **_CSV_OPTIONS)
    lookup_path = f"{path}/{_FULL_NAMES_DIR}/{column}"
    if not exists(spark, lookup_path):
        return rows
    hash_lookup = spark.read.json(
        lookup_path, record(**{column: StringType(), "in_full": StringType()})
    )
    # This filter prunes partitions, so only rows in hashed partitions take part in the join.
    is_hashed = F.col(column).startswith(_HASHED_NAME_PREFIX).eqNullSafe(True)
    restored = lookup_join(rows.filter(is_hashed), hash_lookup, [column]).withColumn(
        column, F.col("in_full")
    )
    return rows.filter(~is_hashed).union(restored.select(schema.names))


def write_partitioned_parquet(
    rows: DataFrame, path: str, column: str, salt: Column | None = None
) -> None:
    """Write a new Parquet dataset partitioned by ``column``."""
    with _limit_partition_coalescing(rows.sparkSession):
        _rebalance_by_partition(rows, column, salt).write.parquet(
            path, partitionBy=column
        )


def read_partitioned_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_partitioned_parquet`."""
    return _read_partitioned(spark, path, schema, "parquet")


def count_rows_per_file(dataset: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty Spark output file, keyed by its ``part`` file name prefix."""
    part_prefix = F.substring_index("_metadata.file_name", "-", 2)
    return dataset.groupBy(part_prefix.alias("part")).agg(
        F.count("*").alias("row_count")
    )


def prepare_for_overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Return ``rows``, checkpointed if necessary so that they can safely overwrite ``path``.

    Spark clears the target before computing anything. If the target is not empty, the rows are therefore
    checkpointed first: a job that fails on its input leaves the existing data intact, and the write only
    has to copy the checkpoint. Raises ``ValueError`` if the target contains the job's own input files.
    """
    fs, target = resolve_hadoop_path(rows.sparkSession, path)
    if not fs.exists(target) or not fs.listStatusIterator(target).hasNext():
        return rows
    target_uri = urlparse(target.toUri().toString())
    for source_uri in map(urlparse, rows.inputFiles()):
        if source_uri[:2] == target_uri[:2] and PurePosixPath(
            source_uri.path
        ).is_relative_to(target_uri.path):
            raise ValueError(
                f"{path} cannot be replaced, because the job reads {source_uri.path} from it."
            )
    return checkpoint_reliably(rows)


def _is_valid_partition_value(column: str) -> Column:
    value = F.col(column)
    dir_name_bytes = (
        len(f"{column}=".encode())
        + F.octet_length(value)
        + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    is_reserved = (
        (value == _NULL_PARTITION)
        | value.startswith(_HASHED_NAME_PREFIX)
        | value.contains("\0")
    )
    return value.isNull() | ((dir_name_bytes <= _MAX_DIR_NAME_BYTES) & ~is_reserved)


def _hash_partition_value(value: Column) -> Column:
    return F.concat(F.lit(_HASHED_NAME_PREFIX), F.sha2(value, 256))


def _rebalance_by_partition(
    rows: DataFrame, column: str, salt: Column | None
) -> DataFrame:
    """Rebalance so that each small output partition becomes one file and large ones are split across tasks.

    Rebalancing uses compressed size, so it misses skew from heavily duplicated rows. A ``salt`` can spread those out.
    """
    return (
        rows.withColumn("_salt", F.lit(0) if salt is None else salt)
        .hint("rebalance", column, "_salt")
        .drop("_salt")
    )


def _limit_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE coalescing of tiny partitions, since each output directory has a fixed cost regardless of row count."""
    return scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "256b"}
    )


def _read_partitioned(
    spark: SparkSession, path: str, schema: StructType, file_format: str, **options
) -> DataFrame:
    with limit_listing_parallelism(spark):
        return spark.read.load(
            path, format=file_format, schema=schema, **options
        ).select(schema.names)
