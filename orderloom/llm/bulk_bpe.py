"""Vectorized byte-pair encoding (BPE) for jobs that process billions of tokens.

A corpus has too many rare words for caching to be effective. Instead, each step applies one merge to all distinct
words in a batch using array operations. Token ids match :class:`Codec`, which is the fallback for unsupported words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.bpe import ID_BYTES, Codec
from orderloom.llm.words import concat_ranges, find_run_starts

# Larger batches have a lower ratio of distinct words. A batch of this size needs about 60 MB of memory.
BULK_BYTES = 2 * 2**20

# Each merge takes one iteration, so long words fall back to the priority queue implementation.
_PLAIN_WORD_CHARACTERS = 40


class BulkCodec(Codec):
    """BPE codec with a vectorized fast path for words made of Latin letters and punctuation."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._pairs = pa.array(
            [left << 32 | right for left, right in self._ranks], pa.int64()
        )
        self._pair_ranks = np.array([*self._ranks.values(), len(self._results)])
        self._merged = np.array(self._results)

        char_symbols = self._spellings.values()
        self._is_letter = np.array(
            [character.isalpha() for character in self._spellings]
        )
        self._widths = np.array(list(map(len, char_symbols)))
        self._inner, self._final = (
            np.array(
                [self._ids[symbol + suffix] for symbol in "".join(char_symbols)],
                np.int32,
            )
            for suffix in ("", self._word_end)
        )
        char_class = "".join(
            f"\\x{{{code_point:X}}}" for code_point in np.flatnonzero(self._widths)
        )
        self._plain_word = f"^[ {char_class}]{{1,{_PLAIN_WORD_CHARACTERS}}}$"

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                self._plain_ids(words.filter(is_plain)),
                super()._word_ids(words.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        symbols, lengths, word_starts = self._spelled(words)
        ids = self._merge_pieces(symbols, lengths)
        token_counts = np.add.reduceat(ids >= 0, word_starts, dtype=np.int32)
        offsets = np.concatenate([[0], np.cumsum(token_counts) * ID_BYTES]).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(ids[ids >= 0].astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmerged symbol ids of all words, the piece lengths, and each word's start offset."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-16-le"), "<u2")
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.utf8_length(words)
        )
        piece_starts = find_run_starts(word_indices, self._is_letter.take(code_points))
        widths = self._widths.take(code_points)
        lengths = np.add.reduceat(widths, piece_starts)
        ends = np.cumsum(lengths)

        symbol_indices = concat_ranges(
            (np.cumsum(self._widths) - self._widths).take(code_points), widths
        )
        symbols = self._inner.take(symbol_indices)
        symbols[ends - 1] = self._final[symbol_indices[ends - 1]]
        return (
            symbols,
            lengths,
            (ends - lengths)[find_run_starts(word_indices[piece_starts])],
        )

    def _merge_pieces(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges within each piece. Return each token id at its first symbol's index, and -1 elsewhere."""
        # Append a sentinel slot that acts as the predecessor and successor of every piece.
        ids = np.append(symbols, np.int32(-1))
        sentinel = len(symbols)
        no_rank = len(self._merged)
        starts, changed = np.cumsum(lengths) - lengths, np.arange(
            len(ids), dtype=np.int32
        )
        prev_idx = changed - 1
        next_idx = changed + 1
        priorities = np.empty(len(ids), int)
        prev_idx[starts] = next_idx[starts + lengths - 1] = next_idx[sentinel] = (
            sentinel
        )
        while len(starts):
            pair_idx = pc.index_in(
                ids.take(changed).astype(int) << 32 | ids.take(next_idx.take(changed)),
                self._pairs,
            )
            priorities[changed] = (
                self._pair_ranks.take(pair_idx.fill_null(-1)) << 32 | changed
            )
            # Fully merged pieces contain only no_rank, so they can safely fall within another piece's range.
            best = np.minimum.reduceat(priorities, starts)
            starts, best = (array[best >> 32 < no_rank] for array in (starts, best))

            left = best & 0xFFFFFFFF
            right = next_idx[left]
            ids[left], ids[right], priorities[right] = (
                self._merged[best >> 32],
                -1,
                no_rank << 32,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            changed = np.concatenate([left, prev_idx[left]])
        return ids[:sentinel]
