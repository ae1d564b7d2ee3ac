"""Streaming jobs that price order lines, deduplicate them, or join them to their orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, StructType

from orderloom.functions.pricing import CURRENT_TARIFF, Tariff
from orderloom.operators.skew import skew_join, find_skewed_keys
from orderloom.schemas import ORDER_HEADERS, ORDER_LINES, project_schema, record
from orderloom.sources.delivered import read_line_stream, parse_data_rows
from orderloom.streaming.job import StreamJob, foreach_cached_batch


class PricedLines(StreamJob):
    """Adds the discount rate and billed amount to each line delivered to ``inbox`` and appends it exactly once."""

    _LINE = project_schema(
        ORDER_LINES, "order_line", "order_id", "ship_date", "total_price"
    )
    _PRICED = StructType([*_LINE, *record(promo=DoubleType(), total_bill=DoubleType())])

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        tariff: Tariff = CURRENT_TARIFF,
    ):
        super().__init__(spark, folder)
        self._text = read_line_stream(spark, inbox)
        self._tariff = tariff
        self._priced = self._table("priced", self._PRICED)

    def result(self) -> DataFrame:
        return self._priced.read()

    def _writer(self) -> DataStreamWriter:
        return self._text.writeStream.foreachBatch(self._process)

    def _process(self, raw_lines: DataFrame, batch_id: int) -> None:
        price = F.col("total_price")
        charges = {
            "promo": self._tariff.promo_rate(price),
            "total_bill": self._tariff.bill(price),
        }
        self._priced.add(
            batch_id, parse_data_rows(raw_lines, ORDER_LINES).withColumns(charges)
        )


class DistinctLines(StreamJob):
    """Deduplicates order lines across all batches, however late a duplicate arrives.

    The output table doubles as deduplication state: each batch is anti-joined to stored rows with the same line IDs.
    Rows that share a line ID but differ in any column are corrections, and all of them are kept.
    """

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines.sparkSession, folder)
        self._lines = lines
        self._passed_on = self._keyed_table("lines", ORDER_LINES, "order_line")

    def result(self) -> DataFrame:
        return self._passed_on.read()

    def _writer(self) -> DataStreamWriter:
        return foreach_cached_batch(self._lines, self._process)

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        # Grouping normalizes -0.0 to 0.0, so take the amounts from the rows rather than from the grouping keys.
        amount_cols = ("unit_price", "total_price")
        group_keys = (
            F.col(name).alias(f"key_{name}") if name in amount_cols else name
            for name in ORDER_LINES.names
        )
        deduped = lines.groupBy(*group_keys).agg(
            *(F.min(name).alias(name) for name in amount_cols)
        )
        if batch_id > 0:
            seen = self._passed_on.matching(lines, as_of=batch_id - 1)
            deduped = deduped.join(
                seen,
                [deduped[name].eqNullSafe(seen[name]) for name in ORDER_LINES.names],
                "anti",
            )
        self._passed_on.add(batch_id, deduped)


class OrderShipments(StreamJob):
    """Joins a stream of orders to a stream of lines shipped 0 to ``within_days`` days after the order date.

    A match is appended as soon as both sides have arrived, however late. Rows from both streams are
    stored in one state table, from which each batch reads only its own order IDs. Lines and orders
    from earlier batches are never joined to each other again.
    """

    _LINE = project_schema(
        ORDER_LINES, "order_id", "order_line", "ship_date", "total_price"
    )
    _ORDER = project_schema(ORDER_HEADERS, "order_id", "city", "order_date")
    _PAIR = project_schema(
        StructType([*_LINE, *_ORDER]),
        "order_id",
        "order_line",
        "city",
        "order_date",
        "ship_date",
        "total_price",
    )

    def __init__(
        self, lines: DataFrame, orders: DataFrame, folder: str, within_days: int = 30
    ):
        super().__init__(lines.sparkSession, folder)
        lines = lines.select(self._LINE.names).dropna(subset=["order_id", "ship_date"])
        orders = orders.select(self._ORDER.names).dropna(
            subset=["order_id", "order_date"]
        )
        self._both = lines.unionByName(orders, allowMissingColumns=True)
        self._within_days = within_days
        self._arrived = self._keyed_table("arrived", self._PAIR, "order_id")
        self._matches = self._table("matches", self._PAIR)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _writer(self) -> DataStreamWriter:
        return foreach_cached_batch(self._both, self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrived.add(batch_id, batch_df)
        new_lines, new_orders = self._sides(batch_df)
        old_lines, old_orders = self._sides(
            self._arrived.matching(batch_df, as_of=batch_id - 1)
        )
        join_keys = ["order_id"]
        all_orders = new_orders.union(old_orders)
        skewed_keys = find_skewed_keys(
            join_keys, new_lines, all_orders, old_lines, new_orders
        )
        joined = skew_join(new_lines, all_orders, join_keys, skewed_keys[:2])
        joined = joined.unionByName(
            skew_join(old_lines, new_orders, join_keys, skewed_keys[2:])
        )
        self._matches.add(
            batch_id,
            joined.filter(
                F.datediff("ship_date", "order_date").between(0, self._within_days)
            ),
        )

    def _sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_line = F.col("ship_date").isNotNull()
        return df.filter(is_line).select(self._LINE.names), df.filter(~is_line).select(
            self._ORDER.names
        )
