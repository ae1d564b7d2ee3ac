"""Vectorized block-max WAND over one shard of an inverted index (Ding and Suel, 2011).

Each posting list is split into blocks that store their maximum score. A document is a pivot if the maxima of
the blocks that cover it sum to at least the current k-th best score, and only pivots are fully scored.
As in variable block-max WAND, block sizes vary: a long list has one block per document range, and its
postings are accessed only through pivots, while in a short list each posting is its own block.

Instead of advancing a cursor per list as in the paper, this finds all pivots of a query at once and scores them in
growing batches, highest upper bound first. After each batch, the updated threshold prunes the remaining pivots.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from orderloom.llm.words import concat_ranges

BLOCK_DOCS = 8

# A posting list is long if it covers at least this fraction of the shard. Sparser lists' bounds would be too loose.
LONG_POSTINGS_FRACTION = 1 / 6

# Number of queries whose block upper bounds are computed in one matrix multiplication.
_QUERY_BATCH_SIZE = 64

# Scores are rounded so that identical documents tie regardless of summation order.
SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


class Shard(NamedTuple):
    """An inverted index shard. Documents are numbered by length so that adjacent ones have similar scores.

    ``terms`` is sorted, and ``sizes`` holds the length of each term's posting list. The lists are concatenated
    in ``postings`` (document numbers) and ``frequencies`` (term frequencies).
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray


class Bm25(NamedTuple):
    """BM25 parameters and the corpus-wide mean document length."""

    k1: float
    b: float
    mean_length: float


class TopHits:
    """The current top ``k`` documents for a query, ordered by descending score, then ascending id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.doc_ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    @property
    def threshold(self) -> float:
        """The score a document's upper bound must exceed to make it a top-k candidate."""
        return (
            max(self.scores[-1] - _SCORE_TOLERANCE, 0)
            if len(self.scores) == self.k
            else 0
        )

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        above_threshold = scores > self.threshold
        if above_threshold.any():
            doc_ids = np.concatenate([self.doc_ids, doc_ids[above_threshold]])
            scores = np.concatenate(
                [self.scores, scores[above_threshold].round(SCORE_DECIMALS)]
            )
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class Searcher:
    """Searches one shard for the sorted ``terms`` of a batch of queries, scoring with their corpus-wide ``idf``."""

    def __init__(
        self, shard: Shard, terms: np.ndarray, idf: np.ndarray, bm25: Bm25
    ) -> None:
        self.doc_ids = shard.doc_ids
        self.scored_in_full = 0
        _, query_term_idx, shard_term_idx = np.intersect1d(
            terms, shard.terms, assume_unique=True, return_indices=True
        )
        sizes = shard.sizes[shard_term_idx]
        starts = np.cumsum(sizes) - sizes

        positions = concat_ranges(
            (np.cumsum(shard.sizes) - shard.sizes)[shard_term_idx], sizes
        )
        postings = shard.postings[positions]
        frequencies = shard.frequencies[positions]
        length_norms = bm25.k1 * (
            1 - bm25.b + bm25.b * shard.lengths / bm25.mean_length
        )
        impacts = (
            np.repeat(idf[query_term_idx] * (bm25.k1 + 1), sizes)
            * frequencies
            / (frequencies + length_norms[postings])
        )
        is_long = sizes >= max(LONG_POSTINGS_FRACTION * len(shard.doc_ids), BLOCK_DOCS)

        # Store short lists as byte strings, so they are copied in bulk rather than gathered element by element.
        self.short_postings, self.short_impacts = np.full((2, len(terms)), b"", object)
        short_slices = list(
            map(slice, starts[~is_long].tolist(), (starts + sizes)[~is_long].tolist())
        )
        for buffers, values in (self.short_postings, postings), (
            self.short_impacts,
            impacts,
        ):
            buffers[query_term_idx[~is_long]] = np.fromiter(
                (values[term_slice].tobytes() for term_slice in short_slices), object
            )

        # Store long lists as a dense document-term matrix, so a pivot's postings are indexed without a search.
        long_idx = np.flatnonzero(is_long)
        self.columns = np.full(len(terms), -1)
        self.columns[query_term_idx[long_idx]] = np.arange(len(long_idx))
        n_blocks = -(-len(shard.doc_ids) // BLOCK_DOCS)
        self.long_impacts = np.zeros((n_blocks * BLOCK_DOCS, len(long_idx)))
        positions = concat_ranges(starts[long_idx], sizes[long_idx])
        self.long_impacts[
            postings[positions], np.repeat(np.arange(len(long_idx)), sizes[long_idx])
        ] = impacts[positions]
        self.block_maxima = self.long_impacts.reshape(
            n_blocks, BLOCK_DOCS, len(long_idx)
        ).max(axis=1)

    def search(
        self, queries: Sequence[np.ndarray], top_hits: Sequence[TopHits]
    ) -> None:
        """Merge this shard's best documents into each query's top hits. Queries are arrays of indices into ``terms``."""
        for batch in batched(zip(queries, top_hits), _QUERY_BATCH_SIZE):
            term_masks = np.zeros((len(batch), self.block_maxima.shape[1]))
            for (query, _), term_mask in zip(batch, term_masks):
                columns = self.columns.take(query)
                term_mask[columns[columns >= 0]] = 1
            for (query, hits), term_mask, block_bounds in zip(
                batch, term_masks, term_masks @ self.block_maxima.T
            ):
                self._score_pivots(
                    self._short_scores(query), term_mask, block_bounds, hits
                )

    def _short_scores(self, query: np.ndarray) -> np.ndarray:
        postings = np.frombuffer(
            b"".join(self.short_postings.take(query).tolist()), np.int32
        )
        impacts = np.frombuffer(b"".join(self.short_impacts.take(query).tolist()))
        return np.bincount(postings, impacts, len(self.long_impacts))

    def _score_pivots(
        self,
        partial_scores: np.ndarray,
        term_mask: np.ndarray,
        block_bounds: np.ndarray,
        hits: TopHits,
    ) -> None:
        upper_bounds = partial_scores + block_bounds.repeat(BLOCK_DOCS)
        pivots = np.flatnonzero(upper_bounds > hits.threshold)
        batch_size = 4 * hits.k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            remaining = pivots[batch_size:]
            hits.offer(
                self.doc_ids.take(batch, mode="clip"),
                partial_scores[batch] + self.long_impacts[batch] @ term_mask,
            )
            self.scored_in_full += len(batch)
            pivots = remaining[upper_bounds[remaining] > hits.threshold]
            batch_size = 8 * batch_size
