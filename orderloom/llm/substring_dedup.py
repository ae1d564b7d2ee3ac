"""Removing every passage that has occurred before, exactly, with the help of recompression.

Shuffling a fingerprint of every window would move several times the corpus. Two lighter shuffles do instead:

1. Every window chooses one of its interior symbols, and equal windows choose alike. The consecutive windows
   that chose one symbol form a stretch, and only stretches are shuffled, by symbol. A stretch equal to an
   earlier one is repeated throughout. One whose symbol no different stretch shares is new throughout.
2. The other stretches, mostly the ends of repeats, are in doubt. Only their windows are compared one by one.

Either way, things count as equal if two independent 64-bit hashes agree. Each batch settles what it can by
itself and sends at most one row per symbol, so a passage in a third of all documents is no heavy key.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    list_array,
    map_batches,
    compute_text_columns,
    slice_by_bytes,
)
from orderloom.llm.corpus import KEY_COLUMNS, document_key
from orderloom.llm.recompression import select_window_symbols
from orderloom.llm.words import (
    Words,
    combine_hashes,
    range_coverage_mask,
    hash_ngrams,
    concat_ranges,
    find_run_starts,
)

_OPEN, _IN_DOUBT, _REPEATED = range(3)

_STRETCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("name", "fingerprint", *KEY_COLUMNS)]
    + [("first", pa.int32()), ("windows", pa.int32()), ("state", pa.int8())]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
    ]
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, symbol_words: int = 5
) -> DataFrame:
    """Cut from ``text`` every word in a run of ``window`` words that also starts earlier in the corpus.

    Earlier means under a smaller ``doc_id``, or further up in the same text. Words are separated by ASCII white
    space and compared as they are; a removed word takes the white space after it along. Adds ``n_words``,
    ``n_removed``, and ``removed``, the half-open ranges of removed word positions. ``symbol_words`` is how
    wide a symbol should be to be rarely shared by chance, and has no effect on the result.

    A null text stays null, and shorter texts than a window stay as they are. Null ids come last, and different
    texts under one id are ordered by their hash. Rows equal in id and text are one document, and all get its
    result. No rows give no rows. Other columns stay, except that a new column replaces one of the same name.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    # The only shuffle of the texts. Spark reads it again for each of the three passes over them.
    texts = docs.select(*document_key(), "text").dropDuplicates(KEY_COLUMNS)

    def by_symbol(words: Words, _: pa.RecordBatch) -> _Stretches:
        return _build_symbol_stretches(words, window, symbol_words)

    def by_window(words: Words, rows: pa.RecordBatch) -> _Stretches:
        return _split_unresolved_stretches(
            words, _Stretches.listed(rows["stretches"]), window
        )

    coarse = _compare(texts, by_symbol)
    repeated = _compare(texts.join(coarse, KEY_COLUMNS), by_window)

    def cut(text: pa.Array, stretches: pa.Array) -> list:
        return _remove_stretches(text, _Stretches.listed(stretches), window)

    kept = docs.drop(*_RESULT_SCHEMA.names[1:])
    others = kept.select(
        *document_key(), F.struct("*").withField("text", F.lit("")).alias("row")
    )
    joined = texts.join(repeated, KEY_COLUMNS, "left").join(others, KEY_COLUMNS)
    row = F.col("row")
    for name, column in compute_text_columns(
        docs.sparkSession, cut, _RESULT_SCHEMA, "text", "stretches"
    ).items():
        row = row.withField(name, column)
    # A generator keeps a later filter from sinking below the join, where it would cut every text a second time.
    return joined.select(F.inline(F.array(row)))


class _Stretches(NamedTuple):
    """Ranges of ``windows`` consecutive windows, from the word ``first`` of the text ``row`` of a batch."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    state: np.ndarray
    name: np.ndarray
    fingerprint: np.ndarray

    @classmethod
    def open(
        cls,
        words: Words,
        starts: np.ndarray,
        windows: np.ndarray,
        name: np.ndarray,
        fingerprint: np.ndarray,
    ) -> "_Stretches":
        """Stretches that are yet to be compared, from the given words on."""
        row = words.owners[starts]
        places = (
            column.astype(np.int32)
            for column in (row, starts - words.bounds[row], windows)
        )
        return cls(*places, np.full(len(row), _OPEN, np.int8), name, fingerprint)

    @classmethod
    def listed(cls, lists: pa.Array) -> "_Stretches":
        """The settled stretches that :func:`_compare` listed for each text."""
        row = np.repeat(
            np.arange(len(lists), dtype=np.int32), lists.value_lengths().fill_null(0)
        )
        blank = np.zeros(len(row), np.uint64)
        return cls(
            row,
            *(column.to_numpy() for column in lists.flatten().flatten()),
            blank,
            blank
        )

    @classmethod
    def joined(cls, *parts: "_Stretches") -> "_Stretches":
        return cls(*map(np.concatenate, zip(*parts)))

    def at(self, positions: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[positions] for column in self))


def _build_symbol_stretches(words: Words, window: int, symbol_words: int) -> _Stretches:
    starts = words.gram_starts(window)
    names, places = (
        column[starts]
        for column in select_window_symbols(words.hashes, window, symbol_words)
    )
    first = find_run_starts(names, places, words.owners[starts])
    windows = np.diff(first, append=len(starts))
    # All windows of a stretch overlap in its symbol, so the first and the last cover every word of it.
    hashes = hash_ngrams(words.hashes, window)
    ends = combine_hashes(hashes[starts[first]], hashes[starts[first] + windows - 1])
    return _Stretches.open(
        words,
        starts[first],
        windows,
        names[first],
        combine_hashes(ends, windows.view(np.uint64)),
    )


def _split_unresolved_stretches(
    words: Words, coarse: _Stretches, window: int
) -> _Stretches:
    """Each window in doubt as a stretch of its own, and the stretches already known to be repeated."""
    doubts = coarse.at(coarse.state == _IN_DOUBT)
    starts = concat_ranges(words.bounds[doubts.row] + doubts.first, doubts.windows)
    hashes = (hash_ngrams(words.hashes, window, seed)[starts] for seed in (1, 2))
    singles = _Stretches.open(words, starts, np.ones_like(starts), *hashes)
    return _Stretches.joined(singles, coarse.at(coarse.state == _REPEATED))


def _compare(
    texts: DataFrame, stretches_of: Callable[[Words, pa.RecordBatch], _Stretches]
) -> DataFrame:
    """For each text that has any, the list of its ``stretches`` that are repeated or in doubt."""

    def stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for unsorted in batches:
            batch = unsorted.sort_by([(column, "ascending") for column in KEY_COLUMNS])
            found = []
            for rows in slice_by_bytes(batch["text"]):
                stretches = stretches_of(Words.of(batch["text"][rows]), batch[rows])
                found.append(stretches._replace(row=stretches.row + rows.start))
            yield _stretches_to_columns(
                _deduplicate_within_batch(_Stretches.joined(*found)), batch
            )

    stretch_rows.__name__ = stretches_of.__name__
    in_order = Window.partitionBy("name").orderBy("fingerprint", *KEY_COLUMNS, "first")
    namesakes = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = (
        F.when(F.col("state") != _OPEN, F.col("state"))
        .when(F.lag("fingerprint").over(in_order) == F.col("fingerprint"), _REPEATED)
        .when(
            F.min("fingerprint").over(namesakes)
            != F.max("fingerprint").over(namesakes),
            _IN_DOUBT,
        )
    )
    return (
        map_batches(texts, stretch_rows, _STRETCH_SCHEMA)
        .withColumn("state", state.cast("byte"))
        .filter(F.col("state").isNotNull() & (F.col("windows") > 0))
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list(F.struct("first", "windows", "state")).alias("stretches"))
    )


def _deduplicate_within_batch(found: _Stretches) -> _Stretches:
    """Compare the stretches of one batch, and leave at most one open per name."""
    known = found.at(found.state != _OPEN)
    found = found.at(found.state == _OPEN)
    found = found.at(
        np.lexsort((found.first, found.row, found.fingerprint, found.name))
    )

    distinct = find_run_starts(found.name, found.fingerprint)
    leading = find_run_starts(found.name[distinct])
    variants = np.diff(leading, append=len(distinct))
    found.state[:] = _REPEATED
    found.state[distinct] = np.where(
        np.repeat(variants, variants) > 1, _IN_DOUBT, _OPEN
    )

    # An empty stretch that equals no real one puts the namesakes in other batches in doubt as well.
    warnings = found.at(distinct[leading[variants > 1]])
    warnings.windows[:], warnings.fingerprint[:], warnings.state[:] = 0, 0, _OPEN
    is_open = found.state == _OPEN
    return _Stretches.joined(
        found.at(is_open),
        warnings,
        _merged(_Stretches.joined(known, found.at(~is_open))),
    )


def _merged(settled: _Stretches) -> _Stretches:
    """Join adjacent stretches of the same state."""
    settled = settled.at(np.lexsort((settled.first, settled.row)))
    before = np.concatenate([[0], np.cumsum(settled.windows)])
    heads = find_run_starts(settled.row, settled.state, settled.first - before[:-1])
    return settled.at(heads)._replace(
        windows=np.diff(before[heads], append=before[-1]).astype(np.int32)
    )


def _stretches_to_columns(
    stretches: _Stretches, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Settled stretches only pass through the shuffle, where their text's hash spreads them."""
    key_id, key_hash = (
        batch[column].to_numpy()[stretches.row] for column in KEY_COLUMNS
    )
    is_open = stretches.state == _OPEN
    name = np.where(is_open, stretches.name.view(np.int64), key_id ^ key_hash)
    fingerprint = np.where(is_open, stretches.fingerprint.view(np.int64), 0)
    return [
        name,
        fingerprint,
        key_id,
        key_hash,
        stretches.first,
        stretches.windows,
        stretches.state,
    ]


def _remove_stretches(texts: pa.Array, stretches: _Stretches, window: int) -> list:
    words = Words.of(texts)
    repeats = stretches.at(stretches.state == _REPEATED)
    starts = words.bounds[repeats.row] + repeats.first
    is_removed = range_coverage_mask(
        starts, starts + repeats.windows + window - 1, len(words)
    )

    removed = np.flatnonzero(is_removed)
    heads = find_run_starts(words.owners[removed], removed - np.arange(len(removed)))
    first = removed[heads]
    lengths = np.diff(heads, append=len(removed))
    row = words.owners[first]
    position = first - words.bounds[row]
    spans = pa.StructArray.from_arrays(
        [position, position + lengths], fields=list(_SPAN_TYPE)
    )

    closing = words.offsets[1:] - 1
    next_word = np.append(words.starts, len(words.data))[first + lengths]
    stays = np.ones(len(words.data), bool)
    stays[
        concat_ranges(
            words.starts[first],
            np.minimum(next_word, closing[row]) - words.starts[first],
        )
    ] = False
    stays[closing] = False
    offsets = np.concatenate(
        [[0], np.cumsum(np.add.reduceat(stays, words.offsets[:-1], dtype=int))]
    )
    kept = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[stays])
    )
    return [
        pc.if_else(texts.is_valid(), kept.cast(pa.string()), None),
        words.counts,
        words.per_text(is_removed),
        list_array(np.bincount(row, minlength=len(texts)), spans),
    ]
