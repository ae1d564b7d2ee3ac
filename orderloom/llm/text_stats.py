"""Vectorized text statistics, computed for a batch of texts at once."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orderloom.llm.words import (
    NON_WHITESPACE,
    Words,
    byte_class,
    combine_hashes,
    range_coverage_mask,
    hash_ngrams,
    is_repeated,
)

MARKUP_SYMBOLS = byte_class(b"#*$%&|<>")

# In UTF-8, every byte except a continuation byte starts a character.
_UTF8_START_BYTES = ~byte_class(bytes(range(0x80, 0xC0)))

_PHRASE_WORDS = 3


class BaseCounts(NamedTuple):
    """Basic text statistics. Each field holds one value per text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def compute_base_counts(words: Words) -> BaseCounts:
    """Count words, word characters, markup symbols, duplicate lines and words in repeated trigrams per text."""
    return BaseCounts(
        words.counts,
        count_bytes(words, NON_WHITESPACE & _UTF8_START_BYTES),
        count_bytes(words, MARKUP_SYMBOLS),
        _count_duplicate_lines(words),
        _count_repeated_phrase_words(words),
    )


def count_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    """Count the bytes matching ``byte_mask`` in each text, including its trailing newline."""
    return np.add.reduceat(
        byte_mask.take(words.data).view(np.uint8), words.offsets[:-1], dtype=np.int64
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    data = words.data.tobytes()
    texts = (data[start:end] for start, end in pairwise(words.offsets.tolist()))
    lines_by_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return np.array([len(lines) - len(set(lines)) for lines in lines_by_text], np.int64)


def _count_repeated_phrase_words(words: Words) -> np.ndarray:
    starts = words.gram_starts(_PHRASE_WORDS)
    phrase_hashes = combine_hashes(
        hash_ngrams(words.hashes, _PHRASE_WORDS)[starts],
        words.owners[starts].view(np.uint64),
    )
    repeated_starts = starts[is_repeated(phrase_hashes)]
    return words.per_text(
        range_coverage_mask(
            repeated_starts, repeated_starts + _PHRASE_WORDS, len(words)
        )
    )
