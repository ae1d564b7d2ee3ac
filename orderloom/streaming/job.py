"""Shared infrastructure for streaming jobs: file sources, checkpointing and restart recovery."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderloom.sources.batch_table import BatchTable, MergeFunction
from orderloom.sources.files import create_file_stream_reader
from orderloom.sources.keyed_table import KeyedTable
from orderloom.workspace import resolve_hadoop_path


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in ``folder`` or its subdirectories."""
    return create_file_stream_reader(spark).schema(schema).parquet(folder)


def foreach_cached_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that caches each batch so ``process_batch`` can reuse it without rereading."""

    def process_with_cache(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(process_with_cache)


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables under ``folder``, to be kept or deleted together.

    When restarted on the same folder, a job resumes from its checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. If None, process available input and stop."""
        fs, job_path = resolve_hadoop_path(self.spark, self.folder)
        if (
            fs.exists(job_path)
            and fs.listStatus(job_path)
            and not fs.exists(job_path.suffix("/checkpoint"))
        ):
            # Batch IDs would restart from 0, so new batches would be mistaken for replays.
            raise ValueError(
                f"{self.folder} holds files but no checkpoint. Use a new folder."
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer()
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        self.start(every).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the writer that connects the job's stream to its sink."""

    def _table(
        self, name: str, schema: StructType, merge: MergeFunction | None = None
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def _keyed_table(self, name: str, schema: StructType, key: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key=key)
