"""Order lines in Parquet, partitioned by shipping month so each month can be overwritten or compacted independently."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from orderloom.functions.dates import month_start
from orderloom.functions.money import rounded_total, sum_ticks
from orderloom.operators.skew import find_skewed_keys, compute_salt
from orderloom.schemas import ORDER_LINES
from orderloom.session import get_shuffle_partitions
from orderloom.sources.files import read_partitioned_parquet, write_partitioned_parquet
from orderloom.sources.journal import Entry, Journal

_SCHEMA = StructType([*ORDER_LINES, StructField("ship_month", DateType())])
_SCHEMA_WITH_FILE = StructType([*_SCHEMA, StructField("file", StringType())])


class ShipMonthDataset:
    """A single-writer dataset at ``path``. Unshipped lines are stored in the null ``ship_month`` partition."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/_compactions", _SCHEMA_WITH_FILE)

    def store(self, lines: DataFrame) -> None:
        """Create the dataset from ``lines``."""
        shipment_key = ["order_id", "ship_date"]
        salt = compute_salt(lines, shipment_key, *find_skewed_keys(shipment_key, lines))
        write_partitioned_parquet(
            lines.withColumn("ship_month", month_start("ship_date")),
            self._path,
            "ship_month",
            salt,
        )

    def replace_month(self, month: date, lines: DataFrame) -> None:
        """Overwrite one month's partition, leaving all other partitions untouched.

        The old files are replaced only after all new files are written. If any line belongs to another
        month, the write fails before anything is replaced. Empty input truncates the partition.
        """
        if self._journal.unfinished():
            raise ValueError(
                f"A compaction of {self._path} was stopped. Run it again first."
            )
        month = month.replace(day=1)
        lines = lines.select(ORDER_LINES.names)
        if lines.isEmpty():
            lines.write.parquet(f"{self._path}/ship_month={month}", mode="overwrite")
            return
        error = F.raise_error(
            f"The correction holds lines that were not shipped in {month:%Y-%m}."
        )
        validated = lines.withColumn(
            "ship_month",
            F.when(month_start("ship_date") == month, month).otherwise(error),
        )
        writer = validated.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, mode="overwrite", partitionBy="ship_month")

    def compact(self, max_rows: int) -> None:
        """Compact partitions that have a file over ``max_rows`` rows, or more files than needed at half that size.

        Spark's partition overwrite is not atomic, so the rows are saved to a journal first. If the job fails
        mid-overwrite, :meth:`read` still returns every row exactly once, and the next compaction restores them.
        """
        if max_rows < 1:
            raise ValueError("max_rows must be positive.")
        lines, pending_months = self._lines_with_files()
        row_count = F.col("line_count")
        needs_compaction = (
            F.col("file_count") > 1 + F.floor(2 * row_count / max_rows)
        ) | (F.col("largest_file_rows") > max_rows)
        to_compact = dict(
            _summarize_partitions(lines)
            .filter(needs_compaction | _month_name().isin(pending_months))
            .select(_month_name(), row_count)
            .collect()
        )
        if to_compact:
            with self._journal.entry(
                lines.filter(_month_name().isin(list(to_compact)))
            ) as entry:
                self._swap_in(entry, to_compact, max_rows)
        self._journal.finish()

    def read(self) -> DataFrame:
        """Return all stored lines with their ``ship_month``."""
        return self._lines_with_files()[0].drop("file")

    def totals(self) -> DataFrame:
        """Return the line count and revenue per month."""
        return self.layout().select("ship_month", "line_count", "revenue")

    def layout(self) -> DataFrame:
        """Return the monthly totals with each partition's ``file_count`` and ``largest_file_rows``."""
        return _summarize_partitions(self._lines_with_files()[0])

    def _swap_in(
        self, entry: Entry, row_counts: Mapping[str, int], max_rows: int
    ) -> None:
        """Overwrite the journaled partitions. One writer per ``max_rows`` rows bounds the file count despite skew."""
        writer_counts = F.create_map(
            *(
                F.lit(x)
                for month in row_counts
                for x in (month, row_counts[month] // max_rows or 1)
            )
        )
        writer_id = F.pmod(
            F.hash(F.spark_partition_id(), *_SCHEMA_WITH_FILE.names),
            writer_counts[_month_name()],
        )
        repartitioned = entry.rows.withColumn("writer", writer_id).repartition(
            get_shuffle_partitions(self._spark), "ship_month", "writer"
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": max_rows,
            "mapreduce.output.basename": f"part-{entry.name}",
        }
        repartitioned.select(_SCHEMA.names).write.save(
            self._path, "parquet", "overwrite", "ship_month", **options
        )

    def _lines_with_files(self) -> tuple[DataFrame, list[str]]:
        """Return all lines with their source ``file`` name, and the months left pending by an interrupted compaction.

        For those months, journaled rows are read in place of their source files, which may have been deleted.
        """
        lines = read_partitioned_parquet(self._spark, self._path, _SCHEMA).withColumn(
            "file", F.col("_metadata.file_name")
        )
        if not (entry := self._journal.unfinished()):
            return lines, []
        compacted_months = lines.filter(
            F.col("file").startswith(f"part-{entry.name}")
        ).select(_month_name())
        pending_months = [
            month
            for (month,) in entry.rows.select(_month_name())
            .subtract(compacted_months)
            .collect()
        ]
        journaled = entry.rows.filter(_month_name().isin(pending_months))
        file_key = F.struct(_month_name().alias("month"), "file")
        other_lines = lines.withColumn("place", file_key).join(
            journaled.select(file_key.alias("place")).distinct(), "place", "anti"
        )
        return (
            other_lines.select(_SCHEMA_WITH_FILE.names).union(journaled),
            pending_months,
        )


def _month_name() -> Column:
    return F.coalesce(F.col("ship_month").cast("string"), F.lit("none"))


def _summarize_partitions(lines: DataFrame) -> DataFrame:
    ticks = sum_ticks(F.col("total_price")).alias("ticks")
    file_stats = lines.groupBy("ship_month", "file").agg(
        F.count("*").alias("rows"), ticks
    )
    return file_stats.groupBy("ship_month").agg(
        F.sum("rows").alias("line_count"),
        rounded_total(F.sum("ticks")).alias("revenue"),
        F.count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )
