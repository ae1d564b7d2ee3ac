"""Order version history (SCD Type 2) built from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.changes import VERSION_COLUMNS, is_delete
from orderloom.operators.running import add_window_columns
from orderloom.operators.skew import find_skewed_keys

_TRACKED_COLUMNS = ("city", "state", "total_price")


def order_versions(changes: DataFrame) -> DataFrame:
    """Return one numbered version per upsert, valid from its timestamp until the order's next upsert or delete."""
    deduped_changes = changes.select(
        "order_id",
        *VERSION_COLUMNS,
        *_TRACKED_COLUMNS,
        (~is_delete()).cast("int").alias("upserts"),
    ).distinct()
    (skewed_keys,) = find_skewed_keys(["order_id"], changes)
    windowed_changes = add_window_columns(
        deduped_changes,
        ["order_id"],
        VERSION_COLUMNS,
        sums=["upserts"],
        leads=["changed_at"],
        heavy=skewed_keys,
    )
    return windowed_changes.filter(F.col("upserts") == 1).select(
        "change_id",
        "order_id",
        F.col("running_upserts").cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        *_TRACKED_COLUMNS,
    )
