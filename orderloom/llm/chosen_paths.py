"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Buckets are split
recursively on sampled tokens: each child holds the sets that share one token. A bucket draws ``1 / threshold``
samples on average, so a pair at the threshold is expected to collide in one child, while less similar pairs
separate quickly. Small buckets are compared by brute force, and the recursion is repeated to reach the target recall.

The tokens a bucket samples are determined by a hash of its path. Each set can therefore be expanded several
levels independently, and Spark is only needed to compute bucket sizes. All runs are processed together.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import map_batches
from orderloom.llm.shingles import SKETCH_SIZE, find_component_roots
from orderloom.llm.words import combine_hashes, mix64, concat_ranges
from orderloom.operators.skew import lookup_join
from orderloom.workspace import checkpoint_reliably

# Number of levels to expand before each bucket size check. Few sets continue past the first check.
LEVELS = (3, 6)

# Buckets of up to this many sets are not split further.
BUCKET_LIMIT = 128

_BUCKET_SCHEMA = pa.schema([("node", pa.int64()), ("path", pa.int64())])
_LINK_SCHEMA = pa.schema([("node", pa.int64()), ("other", pa.int64())])


def find_candidate_links(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return candidate links that connect any similar pair of sets with probability at least ``recall``.

    Each input row has a ``node`` and a ``sketch``. A pair may be connected transitively, because a bucket
    emits at most one link per set rather than all pairs.
    """
    num_runs, min_matches = plan_runs(threshold, recall)
    sets = sets.select("node", "sketch")
    active_sets = sets.withColumn(
        "paths", F.sequence(F.lit(1), F.lit(num_runs)).cast("array<long>")
    )
    small_bucket_dfs = []
    for levels in LEVELS:
        assignments = checkpoint_reliably(_expand_paths(active_sets, levels, threshold))
        buckets = assignments.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("other")
        )
        assignments = checkpoint_reliably(
            lookup_join(assignments, buckets.filter(F.col("size") > 1), ["path"])
        )
        small_bucket_dfs.append(assignments.filter(F.col("size") <= bucket_limit))
        oversized = assignments.filter(F.col("size") > bucket_limit)
        if oversized.isEmpty():
            break
        active_sets = sets.join(
            oversized.groupBy("node").agg(F.collect_list("path").alias("paths")), "node"
        )
    # Sets still in oversized buckets share enough tokens to be likely matches, so further splitting would not help.
    return _compare_within_buckets(
        reduce(DataFrame.union, small_bucket_dfs), sets, min_matches
    ).union(oversized.select("node", "other"))


def plan_runs(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of runs and the minimum matching sketch positions to reach ``recall`` in the worst case.

    The worst case is a pair exactly at the threshold whose buckets stay oversized through the last level.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be from 0.5 to 1, and recall between 0 and 1.")
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array([float(math.comb(SKETCH_SIZE, k)) for k in match_counts])
    match_probs = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    # Allocate 2% of the false negative budget to the sketch comparison.
    min_matches = int(np.searchsorted(np.cumsum(match_probs), (1 - recall) / 50))

    min_children, extra_child_prob = divmod(1 / threshold, 1)
    survival_probs = (match_counts >= min_matches).astype(float)
    for _ in range(sum(LEVELS)):
        miss_probs = 1 - survival_probs * match_counts / SKETCH_SIZE
        survival_probs = 1 - miss_probs**min_children * (
            1 - extra_child_prob + extra_child_prob * miss_probs
        )
    num_runs = 1
    while match_probs @ (1 - survival_probs) ** num_runs > 1 - recall:
        num_runs += 1
    return num_runs, min_matches


def _expand_paths(sets: DataFrame, levels: int, threshold: float) -> DataFrame:
    """Expand each set's ``paths`` by ``levels`` levels and return the resulting bucket assignments."""
    min_children, extra_child_prob = divmod(1 / threshold, 1)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            sketch_matrix = _to_sketch_matrix(batch["sketch"])
            row_indices = np.repeat(
                np.arange(len(batch)), batch["paths"].value_lengths()
            )
            paths = batch["paths"].flatten().to_numpy().view(np.uint64)
            for _ in range(levels):
                fanout = int(min_children) + (mix64(paths) < extra_child_prob * 2**64)
                row_indices = np.repeat(row_indices, fanout)
                paths = combine_hashes(
                    np.repeat(paths, fanout),
                    concat_ranges(np.ones_like(fanout), fanout).view(np.uint64),
                )
                paths = combine_hashes(
                    paths, sketch_matrix[row_indices, paths % SKETCH_SIZE]
                )
            yield [batch["node"].take(row_indices), paths.view(np.int64)]

    return map_batches(sets, expand_batches, _BUCKET_SCHEMA)


def _compare_within_buckets(
    assignments: DataFrame, sets: DataFrame, min_matches: int
) -> DataFrame:
    """Compare sketches pairwise within each small bucket, deduplicating buckets found by multiple runs."""
    buckets = (
        assignments.groupBy("path")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )
    members = buckets.select(
        F.xxhash64("nodes").alias("bucket"), F.explode("nodes").alias("node")
    ).join(sets, "node")
    grouped = members.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("node", "sketch"))).alias("members")
    )

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            nodes, sketches = batch["members"].flatten().flatten()
            bucket_ends = np.cumsum(batch["members"].value_lengths())
            root_indices = [
                end
                - len(matrix)
                + find_component_roots(
                    (matrix == matrix[:, None]).sum(axis=2) >= min_matches
                )
                for end, matrix in zip(
                    bucket_ends, np.split(_to_sketch_matrix(sketches), bucket_ends)
                )
            ]
            yield [nodes, nodes.take(np.concatenate(root_indices))]

    return map_batches(grouped, compare_sketches, _LINK_SCHEMA)


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        -1, SKETCH_SIZE
    )
