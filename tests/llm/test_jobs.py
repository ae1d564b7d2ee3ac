"""Integration tests for the corpus jobs on the test dataset."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from orderloom import cli
from orderloom.llm import jobs
from orderloom.llm.bpe import pack_ids
from tests.llm import test_jaccard_join, test_search
from tests.llm.support import encode_with_reference, library_tokenizer
from tests.support import assert_rows_equal, get_test_data_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def quality(data_dir):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "quality"])
            .to_pydict()
            .values()
        )
    )


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_encoded_document_digests_match_reference(spark, data_dir, texts):
    def compute_digests(text: str) -> tuple:
        ids = encode_with_reference(jobs.WORD_TOKENIZER, text)
        decoded = library_tokenizer(jobs.WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return (
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    assert_rows_equal(
        jobs.encode_documents(spark, data_dir),
        [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()],
    )


def test_packing_has_valid_checksums_and_low_padding(spark, data_dir, texts):
    token_ids = {
        doc_id: [*encode_with_reference(jobs.WORD_TOKENIZER, text), 2]
        for doc_id, text in texts.items()
    }
    pieces = jobs.pack_documents(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.doc_id][piece.start : piece.start + piece.length])
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 4096 * len({piece.sequence_id for piece in pieces})
    )


def test_similar_documents_match_brute_force(spark, data_dir, texts):
    assert_rows_equal(
        jobs.similar_documents(spark, data_dir),
        test_jaccard_join.brute_force_jaccard_join(list(texts.items())),
    )


def test_shards_are_complete_and_balanced(spark, data_dir, texts):
    rows = jobs.shard_documents(spark, data_dir).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(texts[doc_id].encode()) for doc_id in texts
    }
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) < 1.05 * sizes.total() / 8
    )


def test_repeated_passages_match_duckdb(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_rows_equal(
            jobs.repeated_passages(spark, data_dir),
            connection.sql(jobs.REPEATED_PASSAGES_SQL).fetchall(),
        )


def test_quality_rules_agree_with_labels(spark, data_dir, quality):
    rows = [
        row
        for row in jobs.judge_documents(spark, data_dir).collect()
        if row.doc_id in quality
    ]
    label_matches = [
        row.kept == bool(quality[row.doc_id]) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) and not any(
        row.kept and row.base_failed for row in rows
    )


def test_related_documents_match_brute_force(spark, data_dir, texts):
    queries = [(doc_id, text) for doc_id, text in texts.items() if doc_id % 100 == 0]
    assert_rows_equal(
        jobs.related_documents(spark, data_dir),
        test_search.brute_force_search(list(texts.items()), queries, 10),
    )


def test_long_documents_are_flagged(spark, data_dir):
    flags = {
        (row.n_tokens > 4096, row.over_limit)
        for row in jobs.count_document_tokens(spark, data_dir).collect()
    }
    assert flags == {(True, True), (False, False)}


def test_classifier_is_accurate_on_held_out_labels(spark, data_dir, quality):
    rows = jobs.score_documents(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    label_matches = [
        row.predicted == quality[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in quality
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)


@pytest.mark.parametrize("job", [jobs.shard_documents, jobs.judge_pages])
def test_sharding_and_url_jobs_use_no_python_udfs(spark, data_dir, job):
    plan = get_final_plan(job(spark, data_dir))
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count("- Exchange") <= 1
    )


@pytest.mark.parametrize(
    "job", [jobs.encode_documents, jobs.judge_documents, jobs.score_documents]
)
def test_row_wise_jobs_use_one_udf_pass_and_no_shuffle(spark, data_dir, job):
    plan = get_final_plan(job(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_substring_dedup_shuffles_texts_once(spark, as_if_large, data_dir):
    assert (
        get_final_plan(jobs.repeated_passages(spark, data_dir)).count("ReusedExchange")
        == 2
    )


def test_job_runs_from_cli(spark, data_dir, tmp_path):
    arguments = [
        "shard-documents",
        "--data-dir",
        data_dir,
        "--shards",
        "3",
        "--save",
        str(tmp_path / "out"),
    ]
    cli.main(arguments, cli.find_jobs_in_modules([jobs]))
    assert set(pq.read_table(tmp_path / "out")["shard"].to_pylist()) == {0, 1, 2}
