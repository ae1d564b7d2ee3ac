"""Rule-based quality filtering: two heuristic checks followed by a hashed n-gram likelihood ratio.

The ratio comes from importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). It compares the likelihood of a text's n-grams under a multinomial fitted to trusted texts
with their likelihood under one fitted to the raw corpus. Here it is normalized by text length and thresholded,
so the result is deterministic. The n-grams are byte trigrams. Unlike words, their frequencies can be estimated
well from a few trusted texts in any language, and they capture markup attached to words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import map_batches, compute_text_columns, slice_by_bytes
from orderloom.llm.text_stats import BaseCounts, compute_base_counts
from orderloom.llm.words import Words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Text similar to the trusted set scores about 0 however clean the corpus is, so the threshold is well below 0.
# At this value, a typical n-gram is less than half as likely in trusted text as in the corpus.
MIN_LOG_RATIO = -0.75

BUCKET_BITS = 16

# Additive smoothing per bucket, so that n-grams too rare to be expected in the trusted texts are neutral.
_PRIOR_COUNT = 2

# The golden ratio as a 32-bit fraction, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

_BUCKET_COUNT_SCHEMA = pa.schema([("bucket", pa.int64()), ("count", pa.int64())])
_METRICS_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in BaseCounts._fields), ("log_ratio", pa.float64())]
)


def evaluate_quality(
    docs: DataFrame, trusted_docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the ``BaseCounts`` fields, ``log_ratio``, ``base_failed`` and ``kept`` for each row's ``text``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` of
    them are in repeated phrases. Otherwise it is kept if its mean log ratio per n-gram is at least
    ``min_log_ratio``. The multinomials are fitted to all n-grams in ``docs`` and ``trusted_docs``, including
    duplicate rows.

    Null and empty texts have no words and a log ratio of 0, and long texts are not truncated. Without trusted
    text all log ratios are 0, so only the base rules apply. Empty input gives empty output. Output columns
    overwrite existing columns of the same name; other columns pass through and do not affect the result.
    """
    return docs.withColumns(_build_quality_columns(docs, trusted_docs, min_log_ratio))


def filter_by_quality(
    docs: DataFrame, trusted_docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with their columns unchanged."""
    return docs.filter(
        _build_quality_columns(docs, trusted_docs, min_log_ratio)["kept"]
    )


def bucket_log_ratios(docs: DataFrame, trusted_docs: DataFrame) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in trusted text to its probability in the corpus."""
    trusted_counts = _count_ngrams_by_bucket(trusted_docs)
    corpus_counts = _count_ngrams_by_bucket(docs)
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def ngram_buckets(words: Words) -> np.ndarray:
    """Return the hash bucket of the trigram ending at each byte. Each text is left-padded with zeros."""
    ngrams = words.data.astype(np.uint32)
    for _ in range(2):
        prefixes = np.roll(ngrams, 1)
        prefixes[words.offsets[:-1]] = 0
        ngrams = prefixes << 8 | words.data
    return ngrams * _GOLDEN_RATIO_32 >> (32 - BUCKET_BITS)


def _build_quality_columns(
    docs: DataFrame, trusted_docs: DataFrame, min_log_ratio: float
) -> dict[str, Column]:
    weights = docs.sparkSession.sparkContext.broadcast(
        bucket_log_ratios(docs, trusted_docs)
    )

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        log_ratio_sums = np.add.reduceat(
            weights.value.take(ngram_buckets(words)), words.offsets[:-1]
        )
        return [
            *compute_base_counts(words),
            np.where(words.counts, log_ratio_sums / np.diff(words.offsets), 0),
        ]

    metrics = compute_text_columns(
        docs.sparkSession, compute_metrics, _METRICS_SCHEMA, "text"
    )
    failed = (metrics["n_words"] < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return metrics | {
        "base_failed": failed,
        "kept": ~failed & (metrics["log_ratio"] >= min_log_ratio),
    }


def _count_ngrams_by_bucket(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket. Map-side aggregation limits the shuffle to one row per task and bucket."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                counts += np.bincount(
                    ngram_buckets(Words.of(batch["text"][row_slice])),
                    minlength=len(counts),
                )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals_df = (
        map_batches(docs.select("text"), count_ngrams, _BUCKET_COUNT_SCHEMA)
        .groupBy("bucket")
        .agg(F.sum("count"))
    )
    buckets, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(buckets, totals, minlength=2**BUCKET_BITS)
