"""Exact Jaccard verification within candidate groups, counting links without materializing every pair.

A candidate group (the ``hood`` column) too large for one task is split into blocks, and each task compares a pair
of blocks (a tile). This is quadratic, so two lossless pruning rules first eliminate most texts of a large group:

- A text with too many shingles that are unique within its group cannot match any other text. This prunes
  groups whose texts only share a long passage.
- By the triangle inequality, texts within half the maximum Jaccard distance of the group's consensus set (the
  core) are all linked to each other. Among near-duplicates, only pairs with a non-core text need comparing.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import map_batches, slice_by_bytes
from orderloom.llm.shingles import (
    find_component_roots,
    count_pairwise_overlaps,
    hash_shingles,
)
from orderloom.llm.words import find_run_starts
from orderloom.operators.skew import counted_lookup_join
from orderloom.session import get_shuffle_partitions
from orderloom.workspace import checkpoint_reliably

# Target bytes of text per block. Each text counts as at least 1/512 of a block, which also bounds the row count.
BLOCK_BYTES = 2**21
_TEXTS_PER_BLOCK = 512

# Approximate number of texts sampled to build the consensus set, capped at one block.
_CONSENSUS_SAMPLE_SIZE = 32

# Floating-point tolerance, so that pairs exactly at the threshold are not dropped.
_EPSILON = 1e-12

_LINK_SCHEMA = pa.schema(
    [("node", pa.int64()), ("other", pa.int64()), ("links", pa.int64())]
)
_METRICS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("hood", "node", "size")]
    + [("distance", pa.float64()), ("extras", pa.list_(pa.int64()))]
)

Tile = list[tuple[dict, np.ndarray]]


def find_exact_links(
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    block_bytes: int = BLOCK_BYTES,
    count: bool = True,
) -> DataFrame:
    """Return verified similarity links as rows of ``node``, ``other`` and ``links``.

    The input has one row per ``node``, with ``hood``, ``copies`` and ``text``. The output edges have the same
    connected components as the similarity graph. A node's ``links`` sum to the total ``copies`` of the similar
    texts in its group. If ``count`` is false, they only indicate whether a match exists, which allows the core
    to include every text guaranteed to match the text nearest the consensus.
    """
    block_share = F.least(
        F.greatest(F.octet_length("text") / block_bytes, F.lit(1 / _TEXTS_PER_BLOCK)),
        F.lit(0.5),
    )
    texts = checkpoint_reliably(texts.withColumn("share", block_share))
    group_sizes = texts.groupBy("hood").agg(
        _block_count().alias("blocks"), F.count("*").alias("size")
    )
    large_groups = checkpoint_reliably(group_sizes.filter(F.col("blocks") > 1))
    single_tile_columns = {"low": F.lit(0), "high": F.lit(0), "block": F.lit(0)}
    if large_groups.isEmpty():
        return _compare(
            texts.withColumns(single_tile_columns), threshold, shingle_words
        )

    small_group_texts = counted_lookup_join(
        texts, large_groups, ["hood"], "anti"
    ).withColumns(single_tile_columns)
    large_group_texts = counted_lookup_join(texts, large_groups, ["hood"])
    metrics = checkpoint_reliably(
        _compute_consensus_metrics(large_group_texts, shingle_words)
    )
    core_flags = checkpoint_reliably(
        _flag_core_nodes(metrics, threshold, count).join(
            _find_isolated_nodes(metrics, threshold), "node", "anti"
        )
    )
    large_group_texts = counted_lookup_join(
        large_group_texts.select(texts.columns), core_flags, ["node"]
    )
    in_core = F.col("in_core")
    block_layout = large_group_texts.groupBy("hood").agg(
        _block_count(~in_core).alias("rim_blocks"),
        _block_count(in_core).alias("core_blocks"),
        F.min(F.when(in_core, F.col("node"))).alias("other"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    large_group_texts = counted_lookup_join(
        large_group_texts, checkpoint_reliably(block_layout), ["hood"]
    )
    core_links = large_group_texts.filter(in_core).select(
        "node", "other", F.col("core_copies") - F.col("copies")
    )
    tiles = small_group_texts.unionByName(
        _build_non_core_tiles(large_group_texts, in_core).select(
            small_group_texts.columns
        )
    )
    return _compare(tiles, threshold, shingle_words).union(core_links)


def _block_count(condition: Column | None = None) -> Column:
    block_share = (
        F.col("share")
        if condition is None
        else F.when(condition, F.col("share")).otherwise(0)
    )
    return F.ceil(F.sum(block_share))


def _node_hash_bucket(count: Column | str) -> Column:
    """Hash ``node`` into one of ``count`` buckets."""
    return F.pmod(F.xxhash64("node"), count)


def _compute_consensus_metrics(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's ``size`` in shingles, ``distance`` to its group's consensus set, and ``extras`` outside it.

    The same small sample is replicated to every block, so all blocks derive the same consensus. The sample only
    affects how many comparisons are pruned, since any centre gives a valid core.
    """
    is_sampled = (
        _node_hash_bucket(
            F.greatest("blocks", F.ceil(F.col("size") / _CONSENSUS_SAMPLE_SIZE))
        )
        == 0
    )
    sample = texts.filter(is_sampled).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    members = texts.withColumn("block", _node_hash_bucket("blocks"))
    block_rows = sample.withColumn("votes", F.lit(True)).union(
        members.withColumn("votes", F.lit(False))
    )

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for tile in _iter_tiles(batches, ["hood", "block"], shingle_words):
            sample_sets = [shingles for row, shingles in tile if row["votes"]]
            unique_shingles, counts = np.unique(
                np.concatenate([np.empty(0, np.uint64), *sample_sets]),
                return_counts=True,
            )
            consensus = unique_shingles[2 * counts > len(sample_sets)]
            if metrics := [
                (row["hood"], row["node"], *_compare_to_consensus(shingles, consensus))
                for row, shingles in tile
                if not row["votes"]
            ]:
                yield list(map(list, zip(*metrics)))

    return map_batches(
        _repartition_by_keys(block_rows, ["hood", "block"]),
        compute_metrics,
        _METRICS_SCHEMA,
    )


def _compare_to_consensus(
    shingles: np.ndarray, consensus: np.ndarray
) -> tuple[int, float, np.ndarray]:
    extras = np.setdiff1d(shingles, consensus, assume_unique=True)
    return (
        len(shingles),
        1 - (len(shingles) - len(extras)) / (len(consensus) + len(extras)),
        extras.view(np.int64),
    )


def _flag_core_nodes(metrics: DataFrame, threshold: float, count: bool) -> DataFrame:
    """Flag ``in_core`` nodes, which all match each other or, if ``count`` is false, the node nearest the consensus."""
    if count:
        return metrics.select(
            "node", (2 * F.col("distance") <= 1 - threshold).alias("in_core")
        )
    min_distances = checkpoint_reliably(
        metrics.groupBy("hood").agg(F.min("distance").alias("nearest"))
    )
    in_core = F.col("distance") + F.col("nearest") <= 1 - threshold
    return counted_lookup_join(metrics.drop("extras"), min_distances, ["hood"]).select(
        "node", in_core.alias("in_core")
    )


def _find_isolated_nodes(metrics: DataFrame, threshold: float) -> DataFrame:
    """Return nodes that cannot reach the threshold because too many of their shingles are unique in their group."""
    extras = metrics.select(
        "hood", "node", "size", F.explode("extras").alias("shingle")
    ).groupBy("hood", "shingle")
    doc_freqs = extras.agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_ratios = (
        doc_freqs.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg((F.count("*") / F.min("size")).alias("share"))
    )
    return unique_ratios.filter(F.col("share") > 1 - threshold + _EPSILON).select(
        "node"
    )


def _build_non_core_tiles(texts: DataFrame, in_core: Column) -> DataFrame:
    """Replicate each text to every block pair that includes its own block, skipping pairs of two core blocks."""
    non_core_blocks = F.col("rim_blocks")
    block = F.col("block")
    num_partners = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + F.col("core_blocks")
    )
    return (
        texts.filter(non_core_blocks > 0)
        .withColumn(
            "block",
            F.when(
                in_core, non_core_blocks + _node_hash_bucket("core_blocks")
            ).otherwise(_node_hash_bucket(non_core_blocks)),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
    )


def _compare(tiles: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    tile_keys = ["hood", "low", "high"]

    def compare_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tile_links = (
            _find_tile_links(tile, threshold)
            for tile in _iter_tiles(batches, tile_keys, shingle_words)
        )
        for chunk in batched(tile_links, 256):
            yield list(np.concatenate(chunk, axis=1))

    return map_batches(
        _repartition_by_keys(tiles.drop("share"), tile_keys),
        compare_texts,
        _LINK_SCHEMA,
    )


def _find_tile_links(tile: Tile, threshold: float) -> np.ndarray:
    rows, shingle_sets = zip(*tile)
    nodes, copies, blocks = np.array(
        [(row["node"], row["copies"], row["block"]) for row in rows]
    ).T
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = count_pairwise_overlaps(shingle_sets)
    adjacency = overlaps >= (threshold - _EPSILON) * (sizes + sizes[:, None] - overlaps)
    np.fill_diagonal(adjacency, False)
    if rows[0]["low"] != rows[0]["high"]:
        adjacency &= blocks != blocks[:, None]
    return np.array(
        [nodes, nodes[find_component_roots(adjacency)], adjacency @ copies]
    )[:, adjacency.any(axis=1)]


def _repartition_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions.

    The partition count is explicit because near-duplicates compress so well that Spark would underestimate the work.
    """
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, "node")


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], keys: list[str], shingle_words: int
) -> Iterator[Tile]:
    """Group consecutive rows by ``keys``, replacing each row's text with its sorted, distinct shingle hashes."""

    def iter_shingled_rows() -> Iterator[tuple[dict, np.ndarray]]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                hashes, counts = hash_shingles(batch["text"][row_slice], shingle_words)
                for row, shingles in zip(
                    batch[row_slice].drop_columns("text").to_pylist(),
                    np.split(hashes, np.cumsum(counts)),
                ):
                    shingles.sort()
                    yield row, shingles[find_run_starts(shingles)]

    return (
        list(tile)
        for _, tile in groupby(
            iter_shingled_rows(), key=lambda pair: [pair[0][key] for key in keys]
        )
    )
