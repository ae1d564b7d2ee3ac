"""Readers for delivered files: tab-separated text with one header line and no quoting.

Line 1 is always treated as the header, and fields map to columns by position. Blank lines are skipped. Empty,
missing or unparsable fields become null and any extra fields are dropped; the row is kept in either case.

Spark's CSV reader would treat the first non-blank line as the header, and fails on too many fields.
Files are therefore read as text, one block per task, and the task reading a file's first block skips its first row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.fields import parse_field
from orderloom.functions.text import is_blank
from orderloom.session import limit_listing_parallelism, clone_session
from orderloom.sources.files import create_file_stream_reader, read_text
from orderloom.workspace import materialize_to_parquet

SEPARATOR = "\t"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def read_delivered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read typed rows from ``path``, which may be a file, a glob pattern or a directory (read recursively)."""
    scan_session = _create_block_per_task_session(spark)
    with limit_listing_parallelism(scan_session):
        lines = read_text(scan_session, path)
    # This branch opens no files. It only keeps them in the plan's input files, which exports refuse to overwrite.
    empty_scan = _with_first_block_flag(lines.filter(F.col("_metadata.file_size") < 0))
    return parse_data_rows(
        _rebind_to_session(spark, _with_first_block_flag(lines)).union(empty_scan),
        schema,
    )


def read_line_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from incoming files in a dedicated session. Pass each micro-batch to :func:`parse_data_rows`."""
    return _with_first_block_flag(
        create_file_stream_reader(_create_block_per_task_session(spark)).text(input_dir)
    )


def parse_data_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into typed rows, skipping headers and blank lines. The input must be read one block per task."""
    is_header = F.col("in_first_block") & (
        F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    )
    # Emit the split through a generator so that the optimizer does not inline it into every downstream filter.
    wrapped_fields = F.when(
        ~is_blank(F.col("value")), F.array(F.split("value", SEPARATOR, len(schema) + 1))
    )
    data_rows = lines.filter(~is_header).select(
        F.explode(wrapped_fields).alias("fields")
    )
    raw_values = (
        F.nullif(F.get("fields", index), F.lit("")) for index in range(len(schema))
    )
    return data_rows.select(
        *(
            parse_field(value, field.dataType).alias(field.name)
            for value, field in zip(raw_values, schema)
        )
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines without parsing, as ``file_name``, ``line_no`` and ``raw_line``.

    Large files are still read in parallel blocks. Lines are materialized with their position in the
    block, then offset so that numbering continues from the preceding blocks.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_line"),
    )
    lines = materialize_to_parquet(lines, "delivered-lines")
    block_stats = lines.groupBy("file_name", "block").agg(
        F.max("position").alias("last"), F.count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = block_stats.select(
        "file_name", "block", (last_line_no - F.col("last")).alias("shift")
    )
    return lines.join(
        materialize_to_parquet(offsets, "line-shifts"), ["file_name", "block"]
    ).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "raw_line"
    )


def _with_first_block_flag(lines: DataFrame) -> DataFrame:
    return lines.select(
        "value", (F.col("_metadata.file_block_start") == 0).alias("in_first_block")
    )


def _create_block_per_task_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a file open cost so high that no task reads two files. Large files are still split."""
    return clone_session(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16g",
            "spark.sql.files.maxPartitionNum": 2**31 - 1,
        },
    )


def _rebind_to_session(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """Rebind another session's scan to ``spark``, preserving its partitions. Evaluation stays lazy and in the JVM."""
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )
