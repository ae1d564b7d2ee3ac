"""Tests for BM25 search, using brute-force scoring of every document as the reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from orderloom.llm import search
from orderloom.llm.wand import Bm25, Searcher, TopHits
from tests.llm.support import (
    Document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal

CORPUS = [
    (doc_id, generate_text(doc_id % 700, 5 + doc_id % 700 * 7 % 190))
    for doc_id in range(1000)
]
QUERIES = [*CORPUS[::50], (2000, "Ba, KO!"), (2001, "unheard"), (2002, "mitu überché")]


def terms(text: str | None) -> list[str]:
    lowered = "".join(character.lower()[0] for character in text or "")
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", lowered)


def brute_force_search(
    rows: list[Document], queries: list[Document], k: int
) -> list[tuple]:
    doc_stats = [
        (doc_id, Counter(terms(text)), len(terms(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    idf = {
        term: math.log(1 + (len(doc_stats) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    avg_doc_length = sum(length for _, _, length in doc_stats) / len(doc_stats)
    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id].update(terms(text))

    def score(query_terms: set, term_freqs: Counter, length: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * length / avg_doc_length)
        return round(
            sum(
                idf[term] * term_freqs[term] * 2.2 / (term_freqs[term] + length_norm)
                for term in query_terms & term_freqs.keys()
            ),
            6,
        )

    hits = []
    for query_id in terms_by_query.keys() - {None}:
        ranked = sorted(
            (-score(terms_by_query[query_id], term_freqs, length), doc_id)
            for doc_id, term_freqs, length in doc_stats
        )
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return hits


def as_queries(docs_df):
    return docs_df.withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_matches_brute_force_with_single_shard(spark, k):
    result_df = search.search(
        search.build_index(make_documents_df(spark, CORPUS, 1)),
        as_queries(make_documents_df(spark, QUERIES)),
        k,
    )
    assert_rows_equal(result_df, brute_force_search(CORPUS, QUERIES, k))


def test_matches_brute_force_with_many_shards_query_blocks_and_merge_levels(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(search, "_MERGE_WIDTH", 2)
    index = search.build_index(make_documents_df(spark, CORPUS, 5), shard_bytes=60_000)
    assert index.shards.count() > 10
    result_df = search.search(
        index, as_queries(make_documents_df(spark, QUERIES)), block_terms=700
    )
    assert_rows_equal(result_df, brute_force_search(CORPUS, QUERIES, 10))


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    rows = [
        *CORPUS[:100],
        *((5000 - offset, generate_text(9999, 60)) for offset in range(300)),
    ]
    index = search.build_index(make_documents_df(spark, rows), shard_bytes=30_000)
    result_df = search.search(
        index, as_queries(make_documents_df(spark, rows[-1:])), k=3
    )
    assert_rows_equal(
        result_df.select("rank", "doc_id"), [(1, 4701), (2, 4702), (3, 4703)]
    )


def test_block_max_pruning_skips_full_scoring_for_most_documents():
    shard = search.build_shard(
        np.arange(len(CORPUS)), pa.array([text for _, text in CORPUS])
    )
    idf = np.log1p((len(CORPUS) - shard.sizes + 0.5) / (shard.sizes + 0.5))
    searcher = Searcher(shard, shard.terms, idf, Bm25(1.2, 0.75, shard.lengths.mean()))
    query = np.unique(
        search.extract_terms(pa.array([CORPUS[10][1]])).hashes.view(np.int64)
    )
    searcher.search([np.searchsorted(shard.terms, query)], [hits := TopHits(5)])
    assert hits.doc_ids[0] == 10 and searcher.scored_in_full < len(CORPUS) / 3


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["score", "rank", "terms", "term"],
    )
    result_df = search.search(search.build_index(docs_df), as_queries(docs_df), k=4)
    assert_rows_equal(
        result_df,
        brute_force_search(make_edge_case_documents(), make_edge_case_documents(), 4),
    )


@pytest.mark.parametrize(
    "rows, queries", [([], QUERIES), (CORPUS[:5], []), ([(1, None), (2, "?")], QUERIES)]
)
def test_returns_no_hits_without_indexed_terms_or_queries(spark, rows, queries):
    assert search.search(
        search.build_index(make_documents_df(spark, rows)),
        as_queries(make_documents_df(spark, queries)),
    ).isEmpty()
