"""A stored report of revenue per city, updated incrementally as orders change city or are cancelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import rounded_total
from orderloom.operators.changes import VERSION_COLUMNS, is_delete, winning_changes
from orderloom.operators.order_join import (
    count_copies,
    aggregate_order_lines,
    aggregate_weighted_lines,
)
from orderloom.operators.sieve import bloom_filter_join
from orderloom.schemas import CITY_TOTALS, ORDER_CHANGES, project_schema
from orderloom.sources.batch_table import NO_BATCH, BatchTable
from orderloom.workspace import checkpoint_reliably

_CITY_CHANGES_SCHEMA = project_schema(
    ORDER_CHANGES, "order_id", *VERSION_COLUMNS, "change_type", "city"
)


def add_city_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas, which may be negative, to the per-city totals. Cities with no remaining lines are dropped."""
    return (
        totals.unionByName(deltas.select(CITY_TOTALS.names))
        .groupBy("city")
        .agg(F.sum("line_count").alias("line_count"), F.sum("ticks").alias("ticks"))
        .filter(F.col("line_count") > 0)
    )


class CityReport:
    """Revenue per city for static ``lines`` and ``orders``, updated by batches of order changes.

    A refresh retracts each changed order's revenue from its previous city and adds it to its current
    city. Totals are stored in ticks, so rounding errors do not accumulate across refreshes.
    """

    def __init__(self, lines: DataFrame, orders: DataFrame, path: str):
        self._lines = lines.select("order_id", "total_price")
        self._orders = orders.select("order_id", "city")
        self._totals = BatchTable(lines.sparkSession, f"{path}/totals", CITY_TOTALS)
        self._moves = BatchTable(
            lines.sparkSession,
            f"{path}/moves",
            _CITY_CHANGES_SCHEMA,
            merge=winning_changes,
        )

    def build(self) -> None:
        """Write the report for the original orders as version 0, unless it already exists."""
        if self._totals.last_batch() == NO_BATCH:
            initial_totals = aggregate_order_lines(self._lines, self._orders, ["city"])
            self._totals.replace(
                0, add_city_totals(self._totals.read(), initial_totals)
            )

    def refresh(self, changes: DataFrame) -> None:
        """Record a batch of changes and write the next version of the report.

        The report catches up from its last applied batch, so it recovers from a failure between the two steps.
        """
        self.build()
        new_batch_id = max(self._moves.last_batch(), 0) + 1
        self._moves.add(
            new_batch_id, winning_changes(changes.select(_CITY_CHANGES_SCHEMA.names))
        )
        for batch_id in range(self._totals.last_batch() + 1, new_batch_id + 1):
            deltas = self._corrections(
                self._moves.read(as_of=batch_id - 1),
                self._moves.read_added(batch_id, batch_id),
            )
            self._totals.replace(
                batch_id, add_city_totals(self._totals.read(as_of=batch_id - 1), deltas)
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``city`` and ``revenue`` as of ``version``, which defaults to the latest."""
        return self._totals.read(as_of=version).select(
            "city", rounded_total(F.col("ticks")).alias("revenue")
        )

    def _corrections(self, applied: DataFrame, incoming: DataFrame) -> DataFrame:
        """Compute deltas for changed orders: negative for their previous state, positive for their current state."""
        changed_ids = checkpoint_reliably(incoming.select("order_id").distinct())
        lines, base_orders, before = (
            bloom_filter_join(df, changed_ids, ["order_id"], "semi")
            for df in (self._lines, self._orders, applied)
        )
        before = checkpoint_reliably(before)
        after = winning_changes(before.unionByName(incoming))
        previously_unchanged = count_copies(base_orders, ["city"]).join(
            before, "order_id", "anti"
        )
        signed_orders = (
            _select_with_copies(after.filter(~is_delete()), F.lit(1))
            .union(_select_with_copies(before.filter(~is_delete()), F.lit(-1)))
            .union(_select_with_copies(previously_unchanged, -F.col("copies")))
        )
        return aggregate_weighted_lines(lines, signed_orders)


def _select_with_copies(orders: DataFrame, copies: Column) -> DataFrame:
    return orders.select("order_id", "city", copies.alias("copies"))
