"""A streaming job that publishes each shipping day's revenue once the day is closed."""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from orderloom.schemas import ORDER_LINES, record
from orderloom.streaming.job import StreamJob, foreach_cached_batch
from orderloom.streaming.totals import aggregate_line_totals, rounded_revenue
from orderloom.workspace import checkpoint_reliably

# Maximum gap between shipping days before the later day is treated as an outlier.
MAX_PAUSE_DAYS = 30

# A longer gap is accepted if the batch has at least this many dated lines and most of them fall after the gap.
QUORUM = 3


class ClosedShipDays(StreamJob):
    """Publishes each shipping day's revenue once, evicts the day from state, and quarantines late lines.

    A day closes when event time is more than ``grace_days`` past it. Only open days are kept in state
    between batches. A watermark would close days the same way, but it drops late rows silently, and one
    mistyped year would close every day permanently. This job also quarantines lines dated after their arrival
    or far ahead of the other lines, so a backlog or a replay is as safe as a live feed.
    """

    _DAYS = record(ship_date=DateType(), line_count=LongType(), ticks=DoubleType())
    _ASIDE = StructType([*ORDER_LINES, *record(reason=StringType())])

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        grace_days: int = 30,
        max_pause_days: int = MAX_PAUSE_DAYS,
    ):
        super().__init__(lines.sparkSession, folder)
        # In a streaming query, current_date() is fixed per batch and does not change when the batch is replayed.
        self._lines = lines.withColumn("arrived_on", F.current_date())
        self._grace_days = grace_days
        self._max_pause_days = max_pause_days
        self._set_aside = self._table("set_aside", self._ASIDE)
        self._published = self._table("published", self._DAYS)
        self._open = self._table("open", self._DAYS)

    def published(self) -> DataFrame:
        """Return the line count and revenue for each closed day. Published rows are immutable."""
        return self._published.read(as_of=self._open.last_batch()).select(
            "ship_date", "line_count", rounded_revenue()
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines, each with a ``reason`` of 'late', 'undated', 'future' or 'ahead'."""
        return self._set_aside.read(as_of=self._open.last_batch())

    def result(self) -> DataFrame:
        """Return totals for all lines by day and ``status``: 'published', 'open' or a quarantine reason."""
        batch_id = self._open.last_batch()
        quarantined = aggregate_line_totals(
            self._set_aside.read(as_of=batch_id),
            "ship_date",
            F.col("reason").alias("status"),
        )
        published = self._published.read(as_of=batch_id).withColumn(
            "status", F.lit("published")
        )
        open_days = self._open.read(as_of=batch_id).withColumn("status", F.lit("open"))
        totals = published.unionByName(open_days).unionByName(quarantined)
        return totals.select("ship_date", "status", "line_count", rounded_revenue())

    def _writer(self) -> DataStreamWriter:
        return foreach_cached_batch(self._lines, self._process)

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        # The latest accepted day is always still open, so event time can be recovered from the open days.
        open_days = self._open.read(as_of=batch_id - 1)
        ship_day = F.unix_date("ship_date")
        prev_event_day = open_days.agg(F.max(ship_day)).first()[0]
        daily_counts = (
            lines.filter(F.col("ship_date") <= F.col("arrived_on"))
            .groupBy(ship_day)
            .count()
        )
        event_day = advance_event_day(
            prev_event_day, dict(daily_counts.collect()), self._max_pause_days
        )

        reason = (
            F.when(ship_day.isNull(), "undated")
            .when(F.col("ship_date") > F.col("arrived_on"), "future")
            .when(ship_day > F.lit(event_day), "ahead")
            .when(self._is_closed(prev_event_day), "late")
        )
        classified = lines.withColumn("reason", reason)
        self._set_aside.add(batch_id, classified.filter(F.col("reason").isNotNull()))

        daily_totals = checkpoint_reliably(
            open_days.union(
                aggregate_line_totals(
                    classified.filter(F.col("reason").isNull()), "ship_date"
                )
            )
            .groupBy("ship_date")
            .agg(F.sum("line_count").alias("line_count"), F.sum("ticks").alias("ticks"))
        )
        self._published.add(batch_id, daily_totals.filter(self._is_closed(event_day)))
        self._open.replace(batch_id, daily_totals.filter(~self._is_closed(event_day)))

    def _is_closed(self, event_day: int | None) -> Column:
        return (
            F.lit(False)
            if event_day is None
            else F.unix_date("ship_date") < event_day - self._grace_days
        )


def advance_event_day(
    prev_event_day: int | None, daily_counts: Mapping[int, int], max_pause_days: int
) -> int | None:
    """Return the stream's event time after a batch, in days since the Unix epoch.

    Start from the previous event day, or from the batch's median day if that is later, and advance through the
    batch's days until a gap exceeds ``max_pause_days``. A single line can never advance event time by more than that.
    """
    days = sorted(daily_counts)
    cumulative_counts = list(accumulate(daily_counts[day] for day in days))
    event_day = prev_event_day
    if days and (prev_event_day is None or cumulative_counts[-1] >= QUORUM):
        median_day = days[bisect_left(cumulative_counts, cumulative_counts[-1] / 2)]
        event_day = (
            median_day if prev_event_day is None else max(prev_event_day, median_day)
        )
    for day in days:
        if event_day < day <= event_day + max_pause_days:
            event_day = day
    return event_day
