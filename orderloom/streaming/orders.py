"""Streaming jobs that maintain one row per order: its current state or its shipping progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType

from orderloom.operators.changes import is_delete, winning_changes
from orderloom.schemas import ORDER_CHANGES, project_schema, record
from orderloom.streaming.job import StreamJob, foreach_cached_batch


class OrderState(StreamJob):
    """Maintains the current state of each changed order from a stream of upserts and deletes.

    Deleted orders are kept as tombstones so that an older, late-arriving upsert cannot restore them.
    """

    _SHOWN = (
        "order_id",
        "change_id",
        "changed_at",
        "customer_id",
        "city",
        "state",
        "total_price",
    )

    def __init__(self, changes: DataFrame, folder: str):
        super().__init__(changes.sparkSession, folder)
        schema = project_schema(ORDER_CHANGES, *self._SHOWN, "change_type")
        self._changes = changes.select(schema.names)
        self._orders = self._table("orders", schema, merge=winning_changes)

    def result(self) -> DataFrame:
        return self._orders.read().filter(~is_delete()).select(*self._SHOWN)

    def _writer(self) -> DataStreamWriter:
        return self._changes.writeStream.foreachBatch(self._process)

    def _process(self, changes: DataFrame, batch_id: int) -> None:
        self._orders.add(batch_id, winning_changes(changes))


class OrderCompletion(StreamJob):
    """Tracks which orders have shipped their expected number of distinct lines, given a stream of lines.

    Shipped line IDs are stored as rows rather than as a set per order, so large orders are distributed
    across tasks. An order's expected line count is the maximum ``num_order_lines`` of its rows. These counts
    are computed once, in the first batch, and later batches read only those for their own order IDs.
    """

    _ANNOUNCED = record(order_id=LongType(), expected_lines=IntegerType())
    _SHIPPED = record(
        order_id=LongType(),
        order_line=LongType(),
        ship_date=DateType(),
        is_new=BooleanType(),
    )
    _PROGRESS = record(
        order_id=LongType(),
        expected_lines=IntegerType(),
        shipped_lines=LongType(),
        last_ship_date=DateType(),
    )

    def __init__(self, lines: DataFrame, orders: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        self._lines = lines.select("order_id", "order_line", "ship_date").dropna()
        self._orders = orders.select("order_id", "num_order_lines").dropna()
        self._announced = self._keyed_table("announced", self._ANNOUNCED, "order_id")
        self._shipped = self._keyed_table("shipped", self._SHIPPED, "order_id")
        self._progress = self._table("progress", self._PROGRESS, merge=self._add_up)

    def result(self) -> DataFrame:
        return self._progress.read().withColumn(
            "is_complete", F.col("shipped_lines") >= F.col("expected_lines")
        )

    def _writer(self) -> DataStreamWriter:
        return foreach_cached_batch(self._lines, self._process)

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        line_key = ["order_id", "order_line"]
        seen = self._shipped.matching(lines, as_of=batch_id - 1).filter("is_new")
        deduped = lines.groupBy(line_key).agg(F.max("ship_date").alias("ship_date"))
        flagged = deduped.join(
            seen.select(*line_key, F.lit(True).alias("seen")), line_key, "left"
        )
        self._shipped.add(
            batch_id, flagged.withColumn("is_new", F.col("seen").isNull())
        )

        progress_delta = (
            self._shipped.read_added(batch_id, batch_id)
            .groupBy("order_id")
            .agg(
                F.count_if("is_new").alias("shipped_lines"),
                F.max("ship_date").alias("last_ship_date"),
            )
        )
        self._announced.add(
            0,
            self._orders.groupBy("order_id").agg(
                F.max("num_order_lines").alias("expected_lines")
            ),
        )
        self._progress.add(
            batch_id,
            progress_delta.join(self._announced.matching(lines, as_of=0), "order_id"),
        )

    @staticmethod
    def _add_up(progress: DataFrame) -> DataFrame:
        return progress.groupBy("order_id").agg(
            F.max("expected_lines").alias("expected_lines"),
            F.sum("shipped_lines").alias("shipped_lines"),
            F.max("last_ship_date").alias("last_ship_date"),
        )
