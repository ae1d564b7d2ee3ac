"""Running totals and lead values over groups of any size, up to a whole table.

A window function sorts each group in a single task. Groups too large for that are range-partitioned on
the sort key. Each range is processed independently, and one summary row per range propagates the totals
and the lead value across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import SkewedKeys, find_skewed_keys, is_skewed_key
from orderloom.workspace import checkpoint_reliably


def add_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    sums: Sequence[str] = (),
    leads: Sequence[str] = (),
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``group_cols`` and ordered by ``sort_cols`` ascending.

    Each column ``c`` in ``sums`` adds ``running_c``, its sum up to and including the current row, and
    ``total_c``, its sum over the group. Each column in ``leads`` adds ``next_c``, its value in the
    next row. These columns must not contain nulls. Empty ``group_cols`` treats the whole table as one group.

    ``df`` is evaluated more than once, so checkpoint it first if it is expensive. Pass ``heavy`` if the
    skewed keys are already known.
    """
    if not group_cols:
        return _apply_windows_by_range(df, group_cols, sort_cols, sums, leads)
    if heavy is None:
        (heavy,) = find_skewed_keys(group_cols, df)
    if not heavy:
        return _apply_windows(df, group_cols, sort_cols, sums, leads)
    is_skewed = is_skewed_key(group_cols, heavy)
    non_skewed = _apply_windows(
        df.filter(~is_skewed), group_cols, sort_cols, sums, leads
    )
    return non_skewed.unionByName(
        _apply_windows_by_range(
            df.filter(is_skewed), group_cols, sort_cols, sums, leads
        )
    )


def _apply_windows(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    sums: Sequence[str],
    leads: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(F.sum(name).over(running_window).alias(f"running_{name}") for name in sums),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sums),
        *(F.lead(name).over(window).alias(f"next_{name}") for name in leads),
    )


def _apply_windows_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    sums: Sequence[str],
    leads: Sequence[str],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure that both consumers see the same partitioning.
    range_key = F.struct(*group_cols, F.spark_partition_id().alias("_range"))
    partitioned = checkpoint_reliably(
        df.repartitionByRange(*group_cols, *sort_cols).withColumn("_piece", range_key)
    )

    first_cols = [f"first_{name}" for name in leads]
    summaries = partitioned.groupBy("_piece").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.min_by(name, F.struct(*sort_cols)).alias(first_col)
            for name, first_col in zip(leads, first_cols)
        ),
    )
    carryover = _apply_windows(
        summaries,
        [f"_piece.{name}" for name in group_cols],
        ["_piece._range"],
        sums,
        first_cols,
    ).select(
        "_piece",
        F.struct(
            *(
                (F.col(f"running_{name}") - F.col(name)).alias(f"before_{name}")
                for name in sums
            ),
            *(f"total_{name}" for name in sums),
            *(f"next_{first_col}" for first_col in first_cols),
        ).alias("_carried"),
    )

    # ``carryover`` is safe to broadcast: at most one row per shuffle partition plus one per skewed group.
    windowed = _apply_windows(partitioned, ["_piece"], sort_cols, sums, leads).join(
        F.broadcast(carryover), "_piece"
    )
    return windowed.withColumns(
        {
            **{
                f"running_{name}": F.col(f"running_{name}")
                + F.col(f"_carried.before_{name}")
                for name in sums
            },
            **{f"total_{name}": F.col(f"_carried.total_{name}") for name in sums},
            **{
                f"next_{name}": F.coalesce(
                    f"next_{name}", f"_carried.next_first_{name}"
                )
                for name in leads
            },
        }
    ).drop("_piece", "_carried")
