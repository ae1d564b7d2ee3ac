"""A write-ahead journal that keeps rows recoverable while their data files are being overwritten."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.workspace import resolve_hadoop_path


class Entry(NamedTuple):
    """A uniquely named journal entry and its saved rows."""

    name: str
    rows: DataFrame


@dataclass(frozen=True)
class Journal:
    """Only the latest fully written entry is recovered, so a new entry must include any unfinished entry's rows."""

    spark: SparkSession
    path: str
    schema: StructType

    @contextmanager
    def entry(self, df: DataFrame) -> Iterator[Entry]:
        """Journal ``df`` during a ``with`` block. If the block raises or the job stops, the entry stays unfinished."""
        latest_name = self._newest()
        name = f"{int(latest_name.partition('-')[0]) + 1 if latest_name else 0:010d}-{uuid.uuid4().hex}"
        entry_dir = f"{self.path}/{name}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{entry_dir}/rows")
        yield self._entry(name)
        self.finish()
        fs, data_path = resolve_hadoop_path(self.spark, f"{entry_dir}/rows")
        fs.delete(data_path, True)

    def unfinished(self) -> Entry | None:
        """Return the unfinished entry left by an interrupted job, if any."""
        latest_name = self._newest()
        return (
            self._entry(latest_name)
            if latest_name and latest_name not in self._names("finished")
            else None
        )

    def finish(self) -> None:
        """Mark the unfinished entry, if any, as no longer needed for recovery."""
        if entry := self.unfinished():
            fs, marker = resolve_hadoop_path(
                self.spark, f"{self.path}/{entry.name}/finished/_SUCCESS"
            )
            fs.create(marker).close()

    def _entry(self, name: str) -> Entry:
        return Entry(
            name,
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}/rows"),
        )

    def _newest(self) -> str | None:
        return max(self._names("*"), default=None)

    def _names(self, subdir: str) -> list[str]:
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/*/{subdir}/_SUCCESS"
        )
        return [
            marker.getPath().getParent().getParent().getName()
            for marker in fs.globStatus(pattern) or []
        ]
