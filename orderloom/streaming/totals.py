"""Streaming jobs that maintain revenue totals by city, and by product and week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from orderloom.functions.dates import week_start
from orderloom.functions.money import rounded_total, sum_ticks, to_ticks
from orderloom.operators.order_join import count_copies, aggregate_weighted_lines
from orderloom.schemas import CITY_TOTALS, record
from orderloom.session import scoped_settings
from orderloom.streaming.job import StreamJob, foreach_cached_batch
from orderloom.upkeep.city_report import add_city_totals


class CityRevenue(StreamJob):
    """Maintains line count and revenue per city from a stream of lines and a static orders table.

    Each batch's unrounded totals are added to the stored totals. Revenue is null until a line has a price.
    The order-to-city lookup is built once, in the first batch, and each batch reads only its own order IDs from it.
    """

    _CITIES = record(order_id=LongType(), city=StringType(), copies=LongType())

    def __init__(self, lines: DataFrame, orders: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        self._lines = lines.select("order_id", "total_price").dropna(subset="order_id")
        self._orders = orders.select("order_id", "city")
        self._cities = self._keyed_table("cities", self._CITIES, "order_id")
        self._totals = self._table("totals", CITY_TOTALS)

    def result(self) -> DataFrame:
        return self._totals.read().select("city", "line_count", rounded_revenue())

    def _writer(self) -> DataStreamWriter:
        return foreach_cached_batch(self._lines, self._process)

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        self._cities.add(0, count_copies(self._orders, ["city"]))
        order_cities = self._cities.matching(lines, as_of=0)
        deltas = aggregate_weighted_lines(
            lines, order_cities, sums={"ticks": F.sum(to_ticks(F.col("total_price")))}
        )
        self._totals.replace(
            batch_id, add_city_totals(self._totals.read(as_of=batch_id - 1), deltas)
        )


class WeeklyProductRevenue(StreamJob):
    """Maintains line count and revenue per product and shipping week (Monday to Sunday), including late data.

    The state has one row per product and week regardless of line volume, so a few state partitions
    are enough. The partition count is fixed on the first run. Only updated totals are written.
    """

    _WEEKS = record(
        week_start=DateType(),
        product_id=LongType(),
        line_count=LongType(),
        ticks=DoubleType(),
    )

    def __init__(
        self, lines: DataFrame, folder: str, state_partitions: int | None = None
    ):
        super().__init__(lines.sparkSession, folder)
        shipped = lines.filter(F.col("ship_date").isNotNull())
        self._running = aggregate_line_totals(
            shipped, week_start("ship_date").alias("week_start"), "product_id"
        )
        self._state_partitions = (
            state_partitions or self.spark.sparkContext.defaultParallelism
        )
        self._weeks = self._table("weeks", self._WEEKS, merge=self._newest)

    def start(self, every: str | None = None) -> StreamingQuery:
        with scoped_settings(
            self.spark, {"spark.sql.shuffle.partitions": self._state_partitions}
        ):
            return super().start(every)

    def result(self) -> DataFrame:
        return self._weeks.read().select(
            "week_start", "product_id", "line_count", rounded_revenue()
        )

    def _writer(self) -> DataStreamWriter:
        return self._running.writeStream.outputMode("update").foreachBatch(
            self._process
        )

    def _process(self, updated_totals: DataFrame, batch_id: int) -> None:
        if batch_id > self._weeks.last_batch():
            self._weeks.add(batch_id, updated_totals)
        else:
            # A replayed batch is not written again, but it must still be executed for Spark to commit its state.
            updated_totals.write.save(format="noop", mode="overwrite")

    @staticmethod
    def _newest(totals: DataFrame) -> DataFrame:
        """Return the latest totals per week and product. Line counts only increase, so the highest is the latest."""
        return totals.groupBy("week_start", "product_id").agg(
            F.max("line_count").alias("line_count"),
            F.max_by("ticks", "line_count").alias("ticks"),
        )


def aggregate_line_totals(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``line_count`` and unrounded revenue in ``ticks`` for each group."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"), sum_ticks(F.col("total_price")).alias("ticks")
    )


def rounded_revenue() -> Column:
    """Convert the ``ticks`` column to ``revenue``, rounded to cents."""
    return rounded_total(F.col("ticks")).alias("revenue")
