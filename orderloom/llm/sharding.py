"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using only built-in Spark expressions.

Each row gets a pseudo-random sort key. Splitters are refined iteratively from exact byte counts between
candidate keys, reading only keys and sizes. The rows are then shuffled once. Each shard consists of several
key ranges to maintain parallelism when there are few large shards, and row counts give each range's slot offset.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.nested import count_at_most, integer_array
from orderloom.llm.corpus import text_or_empty
from orderloom.session import get_shuffle_partitions
from orderloom.workspace import checkpoint_reliably

# Number of subintervals that each histogram pass divides a splitter's search interval into.
PROBES = 32

# A key is a hash of the row's group, followed by this many bits that order the rows within the group.
_ROW_BITS = 22
_KEY_BITS = 62


def assign_shards(
    docs: DataFrame, n_shards: int, group: str = "doc_id", tolerance: float = 0.001
) -> DataFrame:
    """Add each row's ``size`` (UTF-8 bytes of ``text`` plus 1), ``shard`` and ``slot`` (position in the shard).

    Shards and slots are zero-based. Each shard boundary deviates from its ideal position by at most ``tolerance``
    times the mean shard size, or half the largest row. Rows with the same value in the ``group`` column share a
    shard unless that would violate this bound. The result is independent of the input partitioning.

    A null text has size 1, and null ids and groups are treated as ordinary values. Rows with the same id and
    text are indistinguishable and get consecutive slots in one shard. Small inputs can leave shards empty.
    Output columns overwrite existing columns of the same name; other columns pass through unchanged.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive, and tolerance must not be negative.")
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    group_prefix = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(group), 64 - _KEY_BITS + _ROW_BITS), _ROW_BITS
    )
    key = (
        group_prefix + F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**_ROW_BITS))
    ).alias("key")

    parts_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / n_shards)
    splitters, row_offsets = _find_splitters(
        checkpoint_reliably(docs.select(key, size)),
        n_shards,
        parts_per_shard,
        tolerance,
    )
    slot_offsets = [
        offset - row_offsets[part - part % parts_per_shard]
        for part, offset in enumerate(row_offsets)
    ]

    keyed_df = docs.drop("size", "shard", "slot").select(
        key, size, F.struct("*").alias("row")
    )
    keyed_df = keyed_df.withColumn(
        "part", count_at_most(splitters, F.col("key"))
    ).repartitionById(n_shards * parts_per_shard, "part")
    row_index = (
        F.row_number().over(Window.partitionBy("part").orderBy("key", "row.doc_id")) - 1
    )
    return keyed_df.select(
        "row.*",
        "size",
        F.floor(F.col("part") / parts_per_shard).cast("int").alias("shard"),
        (F.get(integer_array(slot_offsets), F.col("part")) + row_index).alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as a new Parquet dataset partitioned by shard, without a shuffle."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


class _Histogram:
    """Histogram of the non-empty bins between probes. Cut ``c`` precedes bin ``c``; the last cut follows all bins."""

    def __init__(self, key_sizes: DataFrame, probes: Sequence[int]) -> None:
        bin_stats = key_sizes.groupBy(count_at_most(probes, F.col("key"))).agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
        )
        bins = sorted(bin_stats.collect())
        self.lows = [row.low for row in bins]
        self.highs = [row.high for row in bins]
        self.rows_below = list(accumulate((row.rows for row in bins), initial=0))
        self.bytes_below = list(accumulate((row.bytes for row in bins), initial=0))
        self.largest = max((row.largest for row in bins), default=0)

    def cut_at(self, probe: int) -> int:
        return bisect_left(self.lows, probe)


@dataclass
class _SplitterSearch:
    """Search state for the key at the byte-weighted quantile ``share``, with an absolute tolerance of ``slack``."""

    share: float
    slack: float
    probes: list[int]

    @property
    def is_found(self) -> bool:
        return len(self.probes) == 1

    def refine(self, histogram: _Histogram) -> None:
        """Accept the closest probe, or generate new probes between the two that bracket the target."""
        bytes_below = histogram.bytes_below
        total_bytes = histogram.bytes_below[-1]
        probe_by_cut = {histogram.cut_at(probe): probe for probe in self.probes}
        best_cut = min(
            probe_by_cut,
            key=lambda cut: abs(bytes_below[cut] - self.share * total_bytes),
        )
        error_bytes = abs(bytes_below[best_cut] - self.share * total_bytes)
        self.probes = [probe_by_cut[best_cut]]
        if error_bytes > self.slack * total_bytes:
            low = histogram.lows[
                max(
                    cut
                    for cut in probe_by_cut
                    if bytes_below[cut] < self.share * total_bytes
                )
            ]
            high = histogram.highs[
                min(
                    cut
                    for cut in probe_by_cut
                    if bytes_below[cut] > self.share * total_bytes
                )
                - 1
            ]
            is_small_group = (
                low >> _ROW_BITS == high >> _ROW_BITS
                and 2 * error_bytes <= histogram.largest
            )
            if low < high and not is_small_group:
                self.probes = _spread(low, high + 1)


def _find_splitters(
    key_sizes: DataFrame, n_shards: int, parts_per_shard: int, tolerance: float
) -> tuple[list[int], list[int]]:
    """Return the start key of every range except the first, and the number of rows before each range.

    Each histogram has at most ``PROBES + 1`` bins per range, regardless of table size.
    """
    n_parts = n_shards * parts_per_shard
    # Splitters within a shard only balance load across tasks, so they can be approximate.
    searches = [
        _SplitterSearch(
            part / n_parts,
            0.1 / n_parts if part % parts_per_shard else tolerance / n_shards,
            _spread(0, 2**_KEY_BITS),
        )
        for part in range(1, n_parts)
    ]
    while True:
        histogram = _Histogram(
            key_sizes, sorted({probe for search in searches for probe in search.probes})
        )
        for search in searches:
            if not search.is_found:
                search.refine(histogram)
        if all(search.is_found for search in searches):
            break
    range_bounds = [0, *(search.probes[0] for search in searches), 2**_KEY_BITS]
    shard_bounds = sorted(range_bounds[::parts_per_shard])
    start_keys = sorted(
        min(
            max(range_bounds[part], shard_bounds[part // parts_per_shard]),
            shard_bounds[math.ceil(part / parts_per_shard)],
        )
        for part in range(n_parts)
    )
    return start_keys[1:], [
        histogram.rows_below[histogram.cut_at(key)] for key in start_keys
    ]


def _spread(low: int, high: int) -> list[int]:
    return sorted({low + (high - low) * step // PROBES for step in range(PROBES + 1)})
