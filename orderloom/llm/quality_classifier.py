"""Text quality classifier using histogram-based gradient-boosted trees over text statistics.

The model is trained on a bounded sample of labelled documents. It consists of a few small arrays that each
task uses for batch inference, so scoring a corpus takes a single scan and no shuffle.
"""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import compute_text_columns
from orderloom.llm.boosted_trees import BoostingParams, Forest, fit_forest
from orderloom.llm.corpus import get_consistent_labels
from orderloom.llm.text_stats import compute_base_counts, count_bytes
from orderloom.llm.words import Words, byte_class, find_run_starts

# Maximum training sample size. The sampled ids are broadcast and their features are collected to the driver.
SAMPLE_ROWS = 200_000

MIN_SCORE = 0.3

_BYTE_CLASSES = {
    "capitals": byte_class(ascii_uppercase.encode()),
    "digits": byte_class(digits.encode()),
    "punctuation": byte_class(punctuation.encode()),
    "beyond_ascii": byte_class(bytes(range(0xC0, 0x100))),
}
_LINE_BREAK = byte_class(b"\n")
_SHORT_WORD_BYTES = 3


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels.quality`` from the full ``text`` of up to ``sample_rows`` documents.

    Documents are sampled by hash. Ids serve as join keys, not as features. Null and conflicting labels are
    ignored, and duplicate rows count once. With no labelled documents every score is 0.5, and with a single
    class the scores are biased towards that class.
    """
    sampled_labels = (
        get_consistent_labels(labels).orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    )
    schema = pa.schema(
        [(name, pa.float64()) for name in extract_features(pa.array([""]))]
    )
    columns = compute_text_columns(
        docs.sparkSession,
        lambda texts: extract_features(texts).values(),
        schema,
        "text",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(columns)
        .drop("text")
    )
    # One id can match many texts, so apply the limit again after the join.
    sample = (
        examples.distinct()
        .orderBy(F.xxhash64(*examples.columns))
        .limit(sample_rows)
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in schema.names])
    return fit_forest(features, sample["quality"].to_numpy(), settings)


def score(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add a ``score`` column with the probability that each row's ``text`` is of good quality.

    Identical texts get identical scores. Null texts are scored as empty, long texts are not truncated, and
    empty input gives empty output. An existing ``score`` is overwritten; other columns pass through unchanged
    and do not affect the score.
    """
    return docs.withColumn("score", _score(docs, forest))


def filter_by_score(
    docs: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(_score(docs, forest) >= min_score)


def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the model features for each text. All but the word count are ratios, to normalize for length."""
    words = Words.of(texts)
    base_counts = compute_base_counts(words)
    n_words = np.maximum(base_counts.n_words, 1)
    n_chars = np.maximum(base_counts.word_chars, 1)
    n_lines = count_bytes(words, _LINE_BREAK)
    n_distinct, top_word_counts = _compute_vocabulary_stats(words)
    return {
        "words": base_counts.n_words.astype(float),
        "word_length": base_counts.word_chars / n_words,
        "line_length": base_counts.n_words / n_lines,
        "short_words": words.per_text(words.ends - words.starts <= _SHORT_WORD_BYTES)
        / n_words,
        "sentence_ends": words.per_text(words.data[words.ends - 1] == ord("."))
        / n_words,
        "distinct_words": n_distinct / n_words,
        "top_word": top_word_counts / n_words,
        "repeat_words": base_counts.n_repeat_words / n_words,
        "duplicate_lines": base_counts.n_dup_lines / n_lines,
        "symbols": base_counts.n_symbols / n_chars,
        **{
            name: count_bytes(words, byte_mask) / n_chars
            for name, byte_mask in _BYTE_CLASSES.items()
        },
    }


def _compute_vocabulary_stats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the frequency of its most common word."""
    sorted_keys = np.sort(words.owners.view(np.uint64) << 44 | words.hashes >> 20)
    run_starts = find_run_starts(sorted_keys)
    text_indices = words.owners[run_starts]
    top_word_counts = np.zeros(len(words.counts), int)
    np.maximum.at(
        top_word_counts, text_indices, np.diff(run_starts, append=len(sorted_keys))
    )
    return np.bincount(text_indices, minlength=len(words.counts)), top_word_counts


def _score(docs: DataFrame, forest: Forest) -> Column:
    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            forest.probabilities(
                np.column_stack(list(extract_features(texts).values()))
            )
        ]

    return compute_text_columns(
        docs.sparkSession, score_batch, pa.schema([("score", pa.float64())]), "text"
    )["score"]
