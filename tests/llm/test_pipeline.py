"""Tests for the corpus pipeline, end to end and per stage on edge-case input."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.bpe import pack_ids
from orderloom.llm.jobs import EOS_TOKEN_ID, WORD_TOKENIZER
from orderloom.session import BROADCAST_ROWS, scoped_settings
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    encode_with_reference,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.llm.test_quality import CLEAN_DOCS, JUNK_DOCS
from tests.support import assert_rows_equal

PASSAGE = " ".join(split_words(CLEAN_DOCS[5][1])[:60])
INJECTED_DOCS = [
    (500, CLEAN_DOCS[0][1]),
    (501, replace_random_words(CLEAN_DOCS[150][1], 0, 1)),
    (502, "too short"),
    (503, f"{generate_text(503, 200)}\n{PASSAGE}"),
]
# Synthetic documents that pass the quality rules, so only the classifier (trained on some of them) can drop them.
ONE_WORD_PER_LINE_DOCS = [
    (600 + index, "\n".join(split_words(generate_text(600 + index, 60))))
    for index in range(30)
]


def write_corpus(spark, output_dir, rows, labels) -> str:
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in CLEAN_DOCS + JUNK_DOCS + ONE_WORD_PER_LINE_DOCS
        if doc_id % 3
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS + ONE_WORD_PER_LINE_DOCS,
        labels,
    )


@pytest.mark.parametrize(
    "broadcast_rows", [BROADCAST_ROWS.default, 1], ids=["ids broadcast", "texts sifted"]
)
def test_pipeline_packs_exactly_the_clean_text(spark, data_dir, broadcast_rows):
    with scoped_settings(spark, {BROADCAST_ROWS.name: broadcast_rows}):
        pieces = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    packed = defaultdict(bytes)
    for piece in pieces:
        packed[piece.doc_id] += piece.token_ids
    expected = [*CLEAN_DOCS, (503, generate_text(503, 200))]
    assert packed == {
        doc_id: pack_ids([*encode_with_reference(WORD_TOKENIZER, text), EOS_TOKEN_ID])
        for doc_id, text in expected
    }


def test_passage_removal_updates_length_and_drops_emptied_documents(spark, data_dir):
    rows = [(1, PASSAGE), (2, f"é\n{PASSAGE}"), (3, PASSAGE), (4, None)]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(7).cast("long")
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    assert_rows_equal(result_df, [(1, PASSAGE, 7), (2, "é\n", 2), (4, None, 7)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, data_dir, name, stage
):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["kept", "score", "n_words", "n_removed", "class_id"],
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(None).cast("long"))
    result_df = stage(spark, docs_df, data_dir)
    rows = result_df.collect()
    assert {1, None} <= {row.doc_id for row in rows}
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert {(row.kept, row.score, row.n_words, row.row) for row in rows} == {
            ("mine",) * 4
        }


def test_failed_run_resumes_after_completed_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    def run_with_filters(first_filter, second_filter):
        stages = [
            ("first", lambda _, df, __: df.filter(first_filter)),
            ("second", lambda _, df, __: df.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, str(tmp_path)).select("doc_id")

    with pytest.raises(Exception, match="made-up fault"):
        run_with_filters(
            "doc_id < 3", "IF(doc_id = 1, raise_error('made-up fault'), true)"
        )
    assert_rows_equal(run_with_filters("false", "doc_id > 0"), [(1,), (2,)])
    assert_rows_equal(run_with_filters("false", "false"), [(1,), (2,)])


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
