"""The stored orders table, maintained from the order system's change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.changes import (
    VERSION_COLUMNS,
    is_delete,
    supersede_loaded_rows,
    winning_changes,
)
from orderloom.schemas import ORDER_CHANGES, ORDER_HEADERS
from orderloom.sources.batch_table import COMPACTION_THRESHOLD, BatchTable
from orderloom.workspace import checkpoint_reliably


class OrderTable:
    """An initial snapshot of orders plus batches of upserts and deletes.

    The current version of every changed order is stored, including deleted orders. An older change that
    arrives late therefore never overwrites a newer one, and applying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = COMPACTION_THRESHOLD
    ):
        self._table = BatchTable(
            spark, path, ORDER_CHANGES, supersede_loaded_rows, compact_after
        )

    def load(self, orders: DataFrame) -> None:
        """Load the initial snapshot, unless the table is already initialized."""
        self._table.replace(0, orders)

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes atomically, writing only those newer than the order's current version."""
        last_batch_id = max(self._table.last_batch(), 0)
        history = self._table.load(
            [run.folder for run in self._table.runs(last_batch_id)]
        ).dropna(subset="change_id")
        current_versions = history.groupBy("order_id").agg(
            F.max(F.struct(*VERSION_COLUMNS)).alias("standing")
        )
        is_newer = F.isnull("standing") | (
            F.struct(*VERSION_COLUMNS) > F.col("standing")
        )
        newer = checkpoint_reliably(
            winning_changes(changes)
            .join(current_versions, "order_id", "left")
            .filter(is_newer)
        )
        if not newer.isEmpty():
            self._table.add(last_batch_id + 1, newer)

    def read(self) -> DataFrame:
        """Return the current orders: one row per changed order, and all snapshot rows of unchanged orders."""
        return self._table.read().filter(~is_delete()).select(ORDER_HEADERS.names)
