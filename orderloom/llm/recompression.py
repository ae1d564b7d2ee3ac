"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique", 2016).

Each round first replaces every run of identical symbols with a single symbol. It then partitions the symbols
into left and right sets and replaces every adjacent left-right pair with a single symbol.

A symbol's ``name`` is a hash of the symbols it replaces, and hashing that value gives its side in each round.
Both are consistent across tasks without a shared dictionary, so a round needs no shuffle.

Identical passages compress identically except near their boundaries. To bound this effect exactly, each symbol
tracks its context: the range of words that determined how it was formed. Every occurrence of those words
produces the same symbol. A symbol is interior to a window if the window contains its entire context.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderloom.llm.words import combine_hashes, find_run_starts

# Contexts grow by about a third per round, so symbols from later rounds rarely fit a window of a few dozen words.
ROUNDS = 6

_INT64_MAX = np.iinfo(np.int64).max


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each with a hash ``name``, word range ``[start, end)`` and context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in self))


def select_window_symbols(
    word_hashes: np.ndarray, window: int, target_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of one interior symbol for each window of ``window`` word hashes.

    Among symbols spanning at least ``target_width`` words, select the one whose context ends first. If there
    is none, fall back to a narrower symbol and finally to the window's first word. Identical windows therefore
    select the same symbol.
    """
    symbols = Symbols(*map(np.concatenate, zip(*iter_new_symbols(word_hashes))))
    symbols = symbols.at(
        np.flatnonzero((symbols.low >= 0) & (symbols.high - symbols.low <= window))
    )
    widths = np.minimum(symbols.end - symbols.start, target_width)

    pending = np.arange(max(len(word_hashes) - window + 1, 0))
    symbol_hashes = word_hashes[pending]
    starts = pending.copy()
    for width in range(target_width, 1, -1):
        candidates = np.flatnonzero(widths == width)
        earliest_ending = np.full(len(word_hashes), _INT64_MAX)
        np.minimum.at(
            earliest_ending,
            symbols.low[candidates],
            symbols.high[candidates].astype(int) << 32 | candidates,
        )
        earliest_ending = np.minimum.accumulate(earliest_ending[::-1])[::-1][pending]
        is_interior = earliest_ending >> 32 <= pending + window
        resolved = pending[is_interior]
        selected = earliest_ending[is_interior] & 0xFFFFFFFF
        symbol_hashes[resolved], starts[resolved] = (
            symbols.name[selected],
            symbols.start[selected],
        )
        pending = pending[~is_interior]
    return symbol_hashes, starts


def iter_new_symbols(
    word_hashes: np.ndarray, rounds: int = ROUNDS
) -> Iterator[Symbols]:
    """Yield the symbols created in each round, first by run compression and then by pair compression."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    sequence = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    for round_index in range(rounds):
        sequence, run_indices = _compress_runs(sequence, word_hashes)
        yield sequence.at(run_indices)
        sequence, pair_indices = _compress_pairs(sequence, round_index)
        yield sequence.at(pair_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol. Return the new sequence and the indices of runs longer than one."""
    run_starts = find_run_starts(symbols.name)
    run_lengths = np.diff(run_starts, append=len(symbols.name))
    run_indices = np.flatnonzero(run_lengths > 1)
    run_ends = run_starts + run_lengths - 1

    # A run ends where the adjacent symbol differs. Comparing its nearest word is usually enough to detect this.
    result = symbols.at(run_starts)
    matches_prev = np.flatnonzero(
        word_hashes.take(result.start - 1, mode="clip")
        == word_hashes.take(result.end - 1)
    )
    result.end[run_indices] = symbols.end[run_ends[run_indices]]
    matches_next = np.flatnonzero(
        word_hashes.take(result.end, mode="clip") == word_hashes.take(result.start)
    )

    repeat_indices = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    _extend_contexts(
        result,
        repeat_indices - np.arange(1, len(repeat_indices) + 1),
        symbols,
        repeat_indices,
    )
    _extend_contexts(result, matches_prev, symbols, run_starts[matches_prev] - 1)
    _extend_contexts(result, matches_next, symbols, run_ends[matches_next] + 1)
    np.minimum(result.low, result.start - 1, out=result.low)
    np.maximum(result.high, result.end + 1, out=result.high)
    result.name[run_indices] = combine_hashes(
        ~result.name[run_indices], run_lengths[run_indices].view(np.uint64)
    )
    return result, run_indices


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    """Merge each left-right pair into one symbol. Return the new sequence and the indices of the merged symbols."""
    is_left = combine_hashes(symbols.name, round_index).view(np.int64) < 0
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_pair_end[:-1])
    pair_indices = np.flatnonzero(is_pair_end.take(starts + 1))

    # Even when unpaired, a left symbol depends on the next symbol and a right symbol on the previous one.
    result = symbols.at(starts)
    neighbours = starts + 2 * is_left.take(starts) - 1
    np.minimum(result.low, symbols.low.take(neighbours, mode="clip"), out=result.low)
    np.maximum(result.high, symbols.high.take(neighbours, mode="clip"), out=result.high)
    result.end[pair_indices] = symbols.end[neighbours[pair_indices]]
    result.name[pair_indices] = combine_hashes(
        result.name[pair_indices], symbols.name[neighbours[pair_indices]]
    )
    return result, pair_indices


def _extend_contexts(
    target: Symbols,
    target_indices: np.ndarray,
    source: Symbols,
    source_indices: np.ndarray,
) -> None:
    """Extend the target symbols' contexts in place to cover those of the source symbols."""
    np.minimum.at(
        target.low, target_indices, source.low.take(source_indices, mode="clip")
    )
    np.maximum.at(
        target.high, target_indices, source.high.take(source_indices, mode="clip")
    )
