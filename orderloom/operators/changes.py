"""Resolve a change data capture (CDC) log with late, out-of-order and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sieve import bloom_filter_join

# Sort key for changes to the same order; the greatest is the latest.
VERSION_COLUMNS = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches deletes. It is false for unchanged rows, whose ``change_type`` is null."""
    return F.col("change_type").eqNullSafe("delete")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, with all its columns.

    Deletes are kept as tombstones so that they supersede older, late-arriving upserts. Resolving any split of
    the log and then its combined results is the same as resolving the whole log, so batches are safe to replay.
    """
    payload_cols = [
        name for name in changes.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    latest = changes.groupBy("order_id").agg(
        F.max(F.struct(*VERSION_COLUMNS, *payload_cols)).alias("newest")
    )
    return latest.select("order_id", "newest.*").select(changes.columns)


def supersede_loaded_rows(rows: DataFrame) -> DataFrame:
    """Resolve a mix of changes and loaded order rows, which have a null ``change_id``.

    A changed order keeps only its latest change. Every other order keeps all its loaded rows.
    """
    changes = rows.filter(F.col("change_id").isNotNull())
    loaded = rows.filter(F.col("change_id").isNull())
    unchanged = bloom_filter_join(
        loaded, changes.select("order_id").distinct(), ["order_id"], "anti"
    )
    return winning_changes(changes).unionByName(unchanged)


def split_by_receipt_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the log into ``num_batches`` equal ``received_at`` intervals, in chronological order."""
    received_at = F.col("received_at")
    min_time, max_time = changes.agg(F.min(received_at), F.max(received_at)).first()
    if min_time is None:
        return []
    boundaries = [
        F.lit(str(min_time + (max_time - min_time) * i / num_batches)).cast(
            "timestamp_ntz"
        )
        for i in range(1, num_batches)
    ]
    lower_bounds = [F.lit(True), *(received_at >= boundary for boundary in boundaries)]
    upper_bounds = [*(received_at < boundary for boundary in boundaries), F.lit(True)]
    return [
        changes.filter(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
