"""Tests for the quality rules against a pure-Python reference, and for classifier accuracy on held-out rows."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import quality_classifier, quality_rules
from orderloom.llm.boosted_trees import BoostingParams, fit_forest
from orderloom.llm.text_stats import BaseCounts, compute_base_counts
from orderloom.llm.words import Words
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 100 + doc_id)) for doc_id in range(200)]
# Deliberately corrupted synthetic texts: navigation menus and words with markup appended.
JUNK_DOCS = [
    (
        1000 + n,
        [" | ", "### "][n % 2].join(split_words(generate_text(1000 + n, 100 + n))),
    )
    for n in range(40)
]


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_trigram_buckets(text: str) -> list[int]:
    data = b"\0\0" + text.encode() + b"\n"
    return [
        int.from_bytes(data[start : start + 3]) * 0x9E3779B1 % 2**32 >> 16
        for start in range(len(data) - 2)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@given(st.lists(st.none() | st.text("ab \n\r#<é🙂\u00a0", max_size=60), min_size=1))
def test_base_counts_match_reference(texts):
    assert list(
        zip(*compute_base_counts(Words.of(pa.array(texts, pa.string()))))
    ) == list(map(counted_by_hand, texts))


def test_log_ratios_use_trigram_counts_from_all_rows(spark):
    rows = CLEAN_DOCS[:30] + JUNK_DOCS[:5] * 2
    trusted = CLEAN_DOCS[20:40]
    raw_counts, target_counts = (
        Counter(b for _, text in corpus for b in reference_trigram_buckets(text))
        for corpus in (rows, trusted)
    )
    weights = {
        b: math.log(
            (target_counts[b] + 2)
            / (raw_counts[b] * target_counts.total() / raw_counts.total() + 2)
        )
        for b in raw_counts
    }
    expected = [
        (doc_id, np.mean([weights[b] for b in reference_trigram_buckets(text)]))
        for doc_id, text in rows
    ]
    result_df = quality_rules.evaluate_quality(
        make_documents_df(spark, rows), make_documents_df(spark, trusted)
    )
    assert_rows_equal(result_df.select("doc_id", "log_ratio"), expected)


@pytest.mark.parametrize("junk", [JUNK_DOCS, []])
def test_rules_drop_junk_and_keep_unseen_clean_documents(spark, junk):
    assert_rows_equal(
        quality_rules.filter_by_quality(
            make_documents_df(spark, CLEAN_DOCS + junk),
            make_documents_df(spark, CLEAN_DOCS[:60]),
        ),
        CLEAN_DOCS,
    )


def test_base_rule_thresholds_without_trusted_text(spark):
    distinct_words = [f"w{index}" for index in range(50)]
    word_lists = [
        distinct_words[:49],
        distinct_words,
        distinct_words[:25] + ["x"] * 25,
        distinct_words[:24] + ["x"] * 26,
    ]
    result_df = quality_rules.evaluate_quality(
        make_documents_df(spark, enumerate(map(" ".join, word_lists))),
        make_documents_df(spark, []),
    )
    expected = [(0, 0.0, False), (1, 0.0, True), (2, 0.0, True), (3, 0.0, False)]
    assert_rows_equal(result_df.select("doc_id", "log_ratio", "kept"), expected)


def test_rules_handle_edge_cases_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["n_words", "kept", "log_ratio"],
    )
    result_df = quality_rules.evaluate_quality(docs_df, docs_df).select(
        "doc_id", *BaseCounts._fields, "kept", "row"
    )
    expected_counts = [
        (doc_id, *counted_by_hand(text)) for doc_id, text in make_edge_case_documents()
    ]
    assert_rows_equal(
        result_df, [(*row, row[1] >= 50, "mine") for row in expected_counts]
    )
    assert_rows_equal(
        quality_rules.filter_by_quality(docs_df, docs_df).select("kept"),
        [("mine",)] * 7,
    )


def test_rules_handle_empty_input(spark):
    assert (
        quality_rules.evaluate_quality(
            make_documents_df(spark, []), make_documents_df(spark, CLEAN_DOCS)
        ).collect()
        == []
    )


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 2] > -0.3)).astype(int)
    forest = fit_forest(features[:3000], labels[:3000], BoostingParams())
    probabilities = forest.probabilities(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 15:
            return forest.leaves[tree, node - 15]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = [
        forest.bias + sum(get_leaf_value(tree, row) for tree in range(60))
        for row in features[3000:3020]
    ]
    assert probabilities[:20] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_classifier_generalizes_to_unlabeled_documents(spark):
    docs_df = make_documents_df(spark, CLEAN_DOCS + JUNK_DOCS)
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id < 1000))
            for doc_id, _ in CLEAN_DOCS + JUNK_DOCS
            if doc_id % 3
        ],
    )
    assert_rows_equal(
        quality_classifier.filter_by_score(
            docs_df, quality_classifier.train(docs_df, labels_df)
        ),
        CLEAN_DOCS,
    )


def test_training_sample_is_bounded_with_duplicate_ids(spark):
    docs_df = make_documents_df(
        spark, [(doc_id % 2, text) for doc_id, text in CLEAN_DOCS]
    )
    forest = quality_classifier.train(
        docs_df, make_labels_df(spark, [(0, 1), (1, 1)]), sample_rows=9
    )
    assert forest.bias == pytest.approx(math.log(10))


def test_classifier_handles_edge_cases_dirty_labels_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["score", "quality", "words"],
    )
    labels_df = make_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 1),
            (2, 0),
            (3, 0),
            (4, None),
            (None, 1),
            (-7, 1),
            (99, 0),
        ],
    )
    forest = quality_classifier.train(
        docs_df, labels_df, settings=BoostingParams(min_leaf_rows=1)
    )
    assert forest.bias == pytest.approx(math.log(4 / 2))
    rows = quality_classifier.score(docs_df, forest).collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 < row.score < 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_classifier_handles_empty_labels_and_input(spark):
    forest = quality_classifier.train(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert_rows_equal(
        quality_classifier.score(make_documents_df(spark, [(1, "a")]), forest),
        [(1, "a", 0.5)],
    )
    assert (
        quality_classifier.score(make_documents_df(spark, []), forest).collect() == []
    )
