"""Helpers to create Spark sessions and to read or temporarily override their configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter that can be overridden in the session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: a key with fewer rows than this is never worth splitting.
SKEWED_KEY_ROWS = Setting("spark.orderloom.heavyKeyRows", 250)

# Maximum rows in a broadcast lookup table. With a few numbers or a hash per row, this stays under 200 MB.
BROADCAST_ROWS = Setting("spark.orderloom.broadcastRows", 1_000_000)

# Approximate micro-batch size when a stream processes a backlog of files.
BATCH_BYTES = Setting("spark.orderloom.batchBytes", 256 * 2**30)

# Target on-disk input size per distinct-count task. Each task needs roughly 20 times as much memory.
AGGREGATION_TASK_BYTES = Setting("spark.orderloom.countingBytes", 16 * 2**20)

# A shuffle creates one block per map/reduce task pair, so only the session's own settings may exceed this cap.
_MAX_AGGREGATION_PARTITIONS = 20_000


def build_session(
    master: str | None = None,
    enable_hive: bool = False,
    settings: Mapping | None = None,
) -> SparkSession:
    """Build a session for the CLI. Every job can also run on a caller-provided session.

    With ``enable_hive``, warehouse tables are registered in the Hive metastore, making them visible to other tools.
    """
    settings = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("orderloom").config(map=settings)
    if master:
        builder = builder.master(master)
    if enable_hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply settings that Spark only supports per session, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session with overrides that apply to all of the clone's reads, regardless of when they execute."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def create_aggregation_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone the session to scan and aggregate ``input_bytes`` in tasks of up to about ``AGGREGATION_TASK_BYTES``.

    Spark sizes tasks by compressed bytes, but a distinct value that takes a few bytes on disk takes over a
    hundred in a hash table. Partition counts that are already higher are left unchanged.
    """
    bytes_per_task = AGGREGATION_TASK_BYTES.of(spark)
    shuffle_partitions = get_shuffle_partitions(spark)
    num_tasks = min(
        math.ceil(input_bytes / bytes_per_task), _MAX_AGGREGATION_PARTITIONS
    )
    partition_settings = (
        Setting(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        ),
        Setting("spark.sql.shuffle.partitions", shuffle_partitions),
        Setting(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            shuffle_partitions,
        ),
    )
    overrides = {
        setting.name: max(setting.of(spark), num_tasks)
        for setting in partition_settings
    }
    return clone_session(
        spark,
        {
            **overrides,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        },
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit directory listing to one task per core. Spark's one task per directory costs more than the listing."""
    num_cores = spark.sparkContext.defaultParallelism
    return scoped_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )
