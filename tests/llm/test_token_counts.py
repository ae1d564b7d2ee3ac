"""Tests for token counts against the reference tokenizers, and for the token count cache."""

import shutil

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderloom.llm.token_counts import count_tokens
from orderloom.session import BROADCAST_ROWS, scoped_settings
from tests.llm.support import (
    make_documents_df,
    encode_with_reference,
    make_edge_case_documents,
    tokenizer_path,
    with_extra_columns,
)
from tests.support import assert_rows_equal

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"


def reference_token_count(name: str, text: str | None) -> int:
    if name == PIECES:
        return len(
            SentencePieceProcessor(model_file=tokenizer_path(name)).encode(text or "")
        )
    return len(encode_with_reference(name, text))


@pytest.mark.parametrize("name", [PIECES, WORDS])
def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path, name):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["n_tokens", "cached", "content", "holder"],
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_token_count(name, text))
        for doc_id, text in make_edge_case_documents()
    ]
    for cached in (False, True):
        assert_rows_equal(
            count_tokens(docs, name, str(tmp_path)),
            [(*row, cached) for row in expected],
        )


def test_appends_only_distinct_cache_misses(spark, as_if_large, tmp_path):
    count_tokens(
        make_documents_df(spark, enumerate(["the same"] * 90 + ["old"])),
        PIECES,
        str(tmp_path),
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2
    second_run = count_tokens(
        make_documents_df(spark, [(1, "new"), (2, "old"), (3, "new")]),
        PIECES,
        str(tmp_path),
    )
    assert_rows_equal(
        second_run.select("doc_id", "cached"), [(1, False), (2, True), (3, False)]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_cache_lookup_when_digests_exceed_broadcast_threshold(
    spark, as_if_large, tmp_path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(900)]
    with scoped_settings(spark, {BROADCAST_ROWS.name: 10}):
        count_tokens(make_documents_df(spark, rows[:800]), WORDS, str(tmp_path))
        result = count_tokens(
            make_documents_df(spark, rows[700:]), WORDS, str(tmp_path)
        ).drop("n_bytes")
        assert_rows_equal(
            result,
            [
                (doc_id, reference_token_count(WORDS, text), doc_id < 800)
                for doc_id, text in rows[700:]
            ],
        )
    assert spark.read.parquet(str(tmp_path)).count() == 900


def test_cache_is_keyed_by_tokenizer_content(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "Some text")])
    cache_dir = str(tmp_path / "cache")
    renamed = shutil.copy(tokenizer_path(WORDS), tmp_path / "renamed.json")
    cache_hits = [
        count_tokens(docs, str(path), cache_dir).first().cached
        for path in (WORDS, "byte_bpe_50k.json", renamed)
    ]
    assert cache_hits == [False, False, True]


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path):
    result = count_tokens(
        make_documents_df(spark, [(1, "HELLO"), (2, "hello")]),
        WORDS,
        str(tmp_path),
        normalise=F.lower,
    )
    assert_rows_equal(result.select("doc_id", "n_tokens"), [(1, 1), (2, 1)])
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_duplicate_cache_entries_do_not_duplicate_output_rows(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "hello")])
    count_tokens(docs, WORDS, str(tmp_path))
    for part_file in list(tmp_path.rglob("part-*.parquet")):
        shutil.copy(part_file, part_file.with_stem(f"{part_file.stem}-again"))
    assert_rows_equal(count_tokens(docs, WORDS, str(tmp_path)), [(1, 5, 1, True)])


def test_empty_input(spark, tmp_path):
    assert (
        count_tokens(make_documents_df(spark, []), PIECES, str(tmp_path)).collect()
        == []
    )
