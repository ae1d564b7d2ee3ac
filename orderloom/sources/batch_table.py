"""A Parquet table updated in numbered batches, each committed atomically."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.workspace import resolve_hadoop_path

MergeFunction = Callable[[DataFrame], DataFrame]

NO_BATCH = -1
COMPACTION_THRESHOLD = 8


class Run(NamedTuple):
    """A directory containing the combined result of batches ``first`` through ``last``."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class BatchTable:
    """A table that stores each write in its own directory, committed once Spark writes the ``_SUCCESS`` marker.

    Batch IDs are consecutive and start at 0 or 1. Writes are idempotent: a committed batch is skipped, so a job
    interrupted at any point can simply retry its last batch. Files are never modified or deleted. Concurrent
    writers are not supported.

    Whenever ``compact_after`` runs spanning the same number of batches accumulate, they are compacted into one.
    Both the number of directories to list and read and the write amplification therefore grow logarithmically
    with the number of batches. With ``merge``, added rows are upserts: the function reduces the rows of any
    consecutive batches to their current state.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction | None = None
    compact_after: int = COMPACTION_THRESHOLD

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or ``NO_BATCH``."""
        upper_bound = 1
        while self._runs_ending(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2,
                key=lambda batch_id: not self._runs_ending(batch_id),
            )
            - 1
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot after batch ``as_of``."""
        return self._merged(self.runs(as_of))

    def read_added(self, first: int, last: int) -> DataFrame:
        """Read the rows added by batches ``first`` through ``last``, without merging them."""
        batch_ids = range(first, last + 1)
        return self.load(
            [
                run.folder
                for batch_id in batch_ids
                for run in self._runs_ending(batch_id)
                if run.first == batch_id
            ]
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch to the table, compacting runs when the threshold is reached."""
        self.write_run(batch_id, batch_id, df)
        span, merge_factor = 1, max(self.compact_after, 2)
        while (batch_id + 1) % (span * merge_factor) == 0:
            span *= merge_factor
        if span > 1:
            runs = self.runs(batch_id, since=batch_id + 1 - span)
            self.write_run(runs[0].first, batch_id, self._merged(runs))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self.write_run(0, batch_id, df)

    def runs(self, as_of: int | None = None, since: int = 0) -> list[Run]:
        """Return the fewest runs that cover batches ``since`` through ``as_of``, oldest first."""
        runs = []
        batch_id = self.last_batch() if as_of is None else as_of
        while batch_id >= since:
            longest_run = min(self._runs_ending(batch_id), default=None)
            runs += [longest_run] if longest_run else []
            batch_id = (longest_run.first if longest_run else batch_id) - 1
        return runs[::-1]

    def write_run(self, first: int, last: int, df: DataFrame) -> Run:
        """Write ``df`` as the run for batches ``first`` through ``last``, unless that run is already committed."""
        if not (run := self._run(first, last)):
            self._write(
                df.to(self.schema),
                f"{self.path}/{last:010d}/{first:010d}-{uuid.uuid4().hex}",
            )
            if not (run := self._run(first, last)):
                raise OSError(
                    f"Batch {last} was written to {self.path}, but readers cannot find its _SUCCESS file."
                )
        return run

    def load(self, paths: list[str]) -> DataFrame:
        """Read the given directories or files using the table's schema."""
        if not paths:
            return self.spark.createDataFrame([], self.schema).filter("false")
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, run_dir: str) -> None:
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(run_dir)

    def _merged(self, runs: list[Run]) -> DataFrame:
        df = self.load([run.folder for run in runs])
        is_compacted = len(runs) <= 1 and all(run.first < run.last for run in runs)
        return df if self.merge is None or is_compacted else self.merge(df)

    def _run(self, first: int, last: int) -> Run | None:
        return min(
            (run for run in self._runs_ending(last) if run.first == first), default=None
        )

    def _runs_ending(self, batch_id: int) -> list[Run]:
        batch_dir = f"{self.path}/{batch_id:010d}"
        fs, pattern = resolve_hadoop_path(self.spark, f"{batch_dir}/*/_SUCCESS")
        run_names = (
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(pattern) or []
        )
        return [
            Run(int(name.partition("-")[0]), batch_id, f"{batch_dir}/{name}")
            for name in run_names
        ]
