"""Task-local helpers for hashing word shingles, computing MinHash sketches and comparing a bounded number of sets."""

import numpy as np
import pyarrow as pa

from orderloom.llm.words import (
    Words,
    combine_hashes,
    hash_ngrams,
    mix64,
    find_run_starts,
)

SKETCH_SIZE = 128

_MULTIPLIERS = mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)

# Maximum number of cells in each incidence matrix used to count overlaps.
_MAX_MATRIX_CELLS = 2**22


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles, concatenated in text order, and the shingle count per text.

    A text shorter than ``size`` words produces one shingle of all its words. A text with no words produces none.
    """
    words = Words.of(texts)
    counts = np.where(words.counts, np.maximum(words.counts - size + 1, 1), 0)
    hashes = hash_ngrams(words.hashes, size)[words.gram_starts(size)]
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < size))
    short_hashes = words.counts[short_rows].astype(np.uint64)
    for position in range(size - 1):
        short_hashes = combine_hashes(
            short_hashes,
            words.hashes[
                np.minimum(
                    words.bounds[short_rows] + position,
                    words.bounds[short_rows + 1] - 1,
                )
            ],
        )
    return (
        np.insert(
            hashes,
            np.cumsum(counts)[short_rows] - 1 - np.arange(len(short_rows)),
            short_hashes,
        ),
        counts,
    )


def compute_minhash_sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a MinHash sketch of ``SKETCH_SIZE`` 16-bit values for each set. Empty sets get all zeros.

    The probability that two sets sample the same element equals their Jaccard similarity.
    """
    elements = (hashes >> 32).astype(np.uint32)
    non_empty = np.flatnonzero(counts)
    set_starts = (np.cumsum(counts) - counts)[non_empty]
    sketches = np.zeros((len(counts), SKETCH_SIZE), np.uint16)
    for column, multiplier in enumerate(_MULTIPLIERS):
        sketches[non_empty, column] = np.minimum.reduceat(
            elements * multiplier, set_starts
        )
    return sketches


def count_pairwise_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    frequencies = np.diff(find_run_starts(elements[order]), append=len(elements))
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)

    overlaps = np.zeros((len(sets), len(sets)))
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(frequencies), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, len(frequencies) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        np.minimum.at(min_labels, labels, min_labels.copy())
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
