"""Word splitting and hashing for batches of texts, vectorized with numpy to avoid per-word Python loops."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Words longer than this are rare and are hashed individually.
_SHORT_WORD_BYTES = 32


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~byte_class(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Text ``t`` plus a trailing newline is ``data[offsets[t]:offsets[t + 1]]``. It contains words
    ``bounds[t]`` to ``bounds[t + 1] - 1``, and word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE) -> "Words":
        """Split texts into maximal runs of ``word_bytes``. A null text has no words."""
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline, null_handling="replace"
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
        data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        edges = np.flatnonzero(np.diff(word_bytes.take(data), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, np.searchsorted(starts, offsets), starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across machines."""
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )
        hashes = combine_hashes(
            lengths.view(np.uint64),
            uint64_windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = uint64_windows[
                self.starts[pending] + offset
            ] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def hash_ngrams(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``size`` values. Different seeds give independent hashes."""
    ngram_hashes = combine_hashes(hashes, seed)
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        ngram_hashes = combine_hashes(ngram_hashes[:-step], ngram_hashes[step:])
        window_size += step
    return ngram_hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    indices = np.repeat(starts - offsets, lengths)
    indices += np.arange(len(indices))
    return indices


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_idx = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    repeated = np.zeros(len(values), bool)
    repeated[order[duplicate_idx]] = repeated[order[duplicate_idx + 1]] = True
    return repeated
