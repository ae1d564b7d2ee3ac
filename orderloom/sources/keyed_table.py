"""A batch table that uses data skipping to look up rows by key without scanning its full history."""

from bisect import bisect_left
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType

from orderloom.functions.nested import count_at_most
from orderloom.schemas import record
from orderloom.session import BROADCAST_ROWS
from orderloom.sources.batch_table import BatchTable, Run

_KEY_RANGES_SCHEMA = record(
    file=StringType(),
    batch=LongType(),
    low=LongType(),
    high=LongType(),
    has_null=BooleanType(),
)


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A batch table whose runs are sorted by the integer column ``key``, so each file covers a narrow key range.

    The ranges adapt to the key distribution and are recorded once per run in a small min/max statistics table.
    """

    key: str = field(kw_only=True)

    def matching(self, batch_df: DataFrame, as_of: int) -> DataFrame:
        """Return a superset of the rows up to batch ``as_of`` that share a key with ``batch_df``, including null.

        Only files whose range contains a lookup key are read, so a late-arriving row costs one file per run. For a
        small batch, a broadcast semi join also filters the result so that only matching rows are shuffled downstream.
        """
        runs = {run.last: run for run in self.runs(as_of)}
        if not runs:
            return self.load([])
        stats_table = BatchTable(self.spark, f"{self.path}/ranges", _KEY_RANGES_SCHEMA)
        stats_paths = [
            stats_table.write_run(run.first, run.last, self._ranges_of(run)).folder
            for run in runs.values()
        ]
        file_stats = stats_table.load(stats_paths).collect()

        # Keys between two adjacent boundaries map to the same files, so one key can represent each interval.
        # Both lists are proportional in size to the table's file count.
        key = F.col(self.key)
        boundaries = sorted(
            {
                bound
                for stats in file_stats
                if stats.low is not None
                for bound in (stats.low, stats.high)
            }
        )
        intervals = (
            batch_df.groupBy(key.isNull(), count_at_most(boundaries, key))
            .agg(F.min(key), F.count("*"))
            .collect()
        )
        lookup_keys = sorted(
            min_key for _, _, min_key, _ in intervals if min_key is not None
        )

        def contains_lookup_key(low: int | None, high: int | None) -> bool:
            index = len(lookup_keys) if low is None else bisect_left(lookup_keys, low)
            return index < len(lookup_keys) and lookup_keys[index] <= high

        has_null_key = len(lookup_keys) < len(intervals)
        candidate_files = (
            stats
            for stats in file_stats
            if contains_lookup_key(stats.low, stats.high)
            or (has_null_key and stats.has_null)
        )
        df = self.load(
            [f"{runs[stats.batch].folder}/{stats.file}" for stats in candidate_files]
        )
        if sum(row_count for *_, row_count in intervals) > BROADCAST_ROWS.of(
            self.spark
        ):
            return df
        return df.join(
            F.broadcast(batch_df.select(key.alias("_asked"))),
            key.eqNullSafe(F.col("_asked")),
            "semi",
        )

    def _ranges_of(self, run: Run) -> DataFrame:
        key = F.col(self.key)
        by_file = self.load([run.folder]).groupBy(
            F.col("_metadata.file_name").alias("file")
        )
        return by_file.agg(
            F.lit(run.last), F.min(key), F.max(key), F.bool_or(key.isNull())
        ).toDF(*_KEY_RANGES_SCHEMA.names)

    def _write(self, df: DataFrame, run_dir: str) -> None:
        """Write rows sorted by key and salt, so a skewed key can span many files even if its rows are duplicates."""
        salted = df.withColumn("_spread", F.hash(F.spark_partition_id(), *df.columns))
        super()._write(salted.orderBy(self.key, "_spread").drop("_spread"), run_dir)
