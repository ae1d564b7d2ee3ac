"""Tests for substring deduplication, using a brute-force reference that stores every window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.recompression import select_window_symbols
from orderloom.llm.substring_dedup import remove_duplicate_substrings
from orderloom.llm.words import mix64
from tests.llm.support import (
    Document,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force_substring_dedup(rows: list[Document], window: int) -> list[tuple]:
    """Deduplicate in input order and return (id, word count, removed word count, remaining text) per document."""
    seen, results = set(), []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return results


def collect_summaries(result_df) -> list[tuple]:
    rows = result_df.collect()
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed)
        for row in rows
    )
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    ]


def make_overlapping_documents(seed: int, vocab_size: int) -> list[Document]:
    """Generate documents from random words, runs, short repeating patterns, and roughly window-sized earlier spans."""
    rng = random.Random(seed)
    corpus_words = ["start"]
    rows = []
    for doc_id in range(150):
        doc_start = len(corpus_words)
        for _ in range(rng.randrange(8)):
            new_words = [
                f"w{rng.randrange(vocab_size)}" for _ in range(rng.randrange(1, 30))
            ]
            span_start = rng.randrange(len(corpus_words))
            copied_span = corpus_words[
                span_start : span_start + rng.choice([19, 20, 21, 25, 60])
            ]
            corpus_words += rng.choice(
                [
                    new_words,
                    new_words,
                    copied_span,
                    copied_span,
                    new_words[: rng.randrange(1, 5)] * len(new_words),
                ]
            )
        rows.append((doc_id, " ".join(corpus_words[doc_start:])))
    return rows


@settings(max_examples=500, deadline=None)
@given(st.data(), st.sampled_from([2, 3, 5, 1000]))
def test_window_symbol_is_independent_of_surrounding_context(data, vocab_size):
    word_strategy = st.integers(1, vocab_size)
    window = data.draw(st.lists(word_strategy, min_size=20, max_size=20))
    selections = set()
    for _ in range(3):
        prefix = data.draw(st.lists(word_strategy))
        suffix = data.draw(st.lists(word_strategy))
        symbols, starts = select_window_symbols(
            mix64(np.array(prefix + window + suffix, np.uint64)), 20, 5
        )
        selections.add((symbols[len(prefix)], starts[len(prefix)] - len(prefix)))
    assert len(selections) == 1


def test_selects_far_fewer_distinct_symbols_than_windows():
    symbols, _ = select_window_symbols(
        mix64(np.arange(1, 20_000, dtype=np.uint64)), 20, 5
    )
    assert len(set(symbols)) < len(symbols) / 6


@pytest.mark.parametrize(
    "vocabulary, window", [(2, 20), (4, 20), (5000, 20), (5000, 50), (30, 3), (5000, 1)]
)
def test_deduplicates_overlapping_documents_across_tasks(
    spark, as_if_large, vocabulary, window
):
    rows = make_overlapping_documents(window, vocabulary)
    assert_rows_equal(
        collect_summaries(
            remove_duplicate_substrings(make_documents_df(spark, rows), window)
        ),
        brute_force_substring_dedup(rows, window),
    )


def test_handles_frequent_passage_and_its_near_duplicates(spark):
    passage = generate_text(0, 60)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 25)} {replace_random_words(passage, doc_id, doc_id % 3)}",
        )
        for doc_id in range(1, 300)
    ]
    assert_rows_equal(
        collect_summaries(remove_duplicate_substrings(make_documents_df(spark, rows))),
        brute_force_substring_dedup(rows, 20),
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc y\n\nz a b c\n"), (3, "a b")]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), window=3
    ).select("doc_id", "text", "removed")
    assert_rows_equal(
        result_df,
        [(1, "a b c", []), (2, " x\ty\n\nz ", [(1, 4), (6, 9)]), (3, "a b", [])],
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["n_words", "removed", "stretches", "name", "state"],
    )
    result_df = remove_duplicate_substrings(docs_df)
    sorted_rows = sorted(
        set(make_edge_case_documents()), key=lambda row: (row[0] is None, row[0] or 0)
    )
    expected = dict(zip(sorted_rows, brute_force_substring_dedup(sorted_rows, 20)))
    assert_rows_equal(
        collect_summaries(result_df),
        [expected[row] for row in make_edge_case_documents()],
    )
    assert_rows_equal(
        result_df.filter("text IS NULL").select("doc_id", "stretches"),
        [(3, "mine"), (None, "mine")],
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
