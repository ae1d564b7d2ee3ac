"""Tests for the Jaccard similarity join, using a brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import exact_links
from orderloom.llm.chosen_paths import plan_runs
from orderloom.llm.jaccard_join import (
    SimilarityParams,
    drop_near_duplicates,
    cluster_similar_documents,
)
from orderloom.llm.shingles import find_component_roots, hash_shingles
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


def make_shingles(text: str | None) -> list[tuple]:
    words = split_words(text)
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    ]


def brute_force_jaccard_join(rows: list[Document]) -> list[tuple]:
    shingle_sets = [set(make_shingles(text)) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                for member in merged:
                    clusters[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return [
        (row[0], min(doc_ids, default=None), count)
        for row, doc_ids, count in zip(rows, member_ids, link_counts)
    ]


def make_near_duplicate_corpus() -> list[Document]:
    """Build a large near-duplicate cluster, a transitive chain, exact duplicates, and dissimilar texts sharing a passage."""
    template = generate_text(1, 150)
    passage = generate_text(2, 70)
    chain_words = split_words(generate_text(3, 600))
    texts = [replace_random_words(template, seed, seed % 4) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 450, 12)]
    texts += [
        f"{passage} {generate_text(100 + seed, 10 + seed % 30)}" for seed in range(80)
    ]
    texts += [generate_text(500 + seed, 60) for seed in range(60)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@given(st.lists(st.none() | st.text("ab ", max_size=25), min_size=1))
def test_shingle_hashes_map_one_to_one_to_shingles(texts):
    hashes, counts = hash_shingles(pa.array(texts, pa.string()), 5)
    expected = [shingle for text in texts for shingle in make_shingles(text)]
    assert counts.tolist() == [len(make_shingles(text)) for text in texts]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))))
def test_finds_connected_components_of_adjacency_matrix(edges):
    adjacency = np.zeros((12, 12), bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True
    reachable = np.linalg.matrix_power(adjacency | np.eye(12, dtype=bool), 12)
    assert find_component_roots(adjacency).tolist() == reachable.argmax(axis=1).tolist()


def test_higher_recall_requires_more_runs():
    assert plan_runs(0.8, 0.9)[0] < plan_runs(0.8, 0.99)[0] < plan_runs(0.8, 0.9999)[0]
    assert plan_runs(1.0, 0.9999)[0] == 1
    with pytest.raises(ValueError):
        plan_runs(0.8, 1.0)


def test_near_duplicate_clusters_match_brute_force(spark):
    assert_rows_equal(
        cluster_similar_documents(
            make_documents_df(spark, make_near_duplicate_corpus())
        ),
        brute_force_jaccard_join(make_near_duplicate_corpus()),
    )


def test_handles_groups_exceeding_bucket_and_block_limits(spark, as_if_large):
    result_df = cluster_similar_documents(
        make_documents_df(spark, make_near_duplicate_corpus()),
        SimilarityParams(bucket_limit=8, block_bytes=15_000),
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(make_near_duplicate_corpus()))


def test_matches_pairs_at_threshold_but_not_below(spark):
    bases = [[f"w{pair}x{position}" for position in range(104)] for pair in range(400)]
    texts = [
        " ".join(words[:length])
        for pair, words in enumerate(bases)
        for length in (104, 84 - pair % 2)
    ]
    matched_rows = (
        cluster_similar_documents(make_documents_df(spark, enumerate(texts)))
        .filter("n_links > 0")
        .collect()
    )
    assert {row.doc_id // 2 % 2 for row in matched_rows} == {0}
    assert len(matched_rows) >= 0.99 * 400


@pytest.fixture
def links_without_comparing(spark, monkeypatch):
    """Return a function that links one large neighbourhood (two copies per text), asserting no pairwise comparisons."""
    original_compare = exact_links._compare

    def assert_no_comparisons(tiles_df, *args):
        assert tiles_df.isEmpty()
        return original_compare(tiles_df, *args)

    def find_links(texts, count=True):
        nodes_df = make_documents_df(spark, enumerate(texts)).selectExpr(
            "0L AS hood", "doc_id AS node", "2 AS copies", "text"
        )
        return exact_links.find_exact_links(nodes_df, 0.8, 5, 30_000, count)

    monkeypatch.setattr(exact_links, "_compare", assert_no_comparisons)
    return find_links


def test_dense_cluster_link_counts_are_derived_from_cluster_size(
    links_without_comparing,
):
    links_df = links_without_comparing(
        replace_random_words(generate_text(1, 200), seed, 1) for seed in range(300)
    )
    assert_rows_equal(links_df, [(node, 0, 598) for node in range(300)])


def test_sparse_cluster_is_connected_through_original_document(links_without_comparing):
    links_df = links_without_comparing(
        (
            replace_random_words(generate_text(1, 200), seed, 4 * bool(seed))
            for seed in range(300)
        ),
        count=False,
    )
    assert_rows_equal(links_df.drop("links"), [(node, 0) for node in range(300)])


def test_documents_sharing_only_a_passage_are_not_linked(links_without_comparing):
    unique_suffixes = (
        " ".join(f"w{seed}x{position}" for position in range(40)) for seed in range(300)
    )
    assert links_without_comparing(
        f"{generate_text(1, 120)} {suffix}" for suffix in unique_suffixes
    ).isEmpty()


def test_dedup_keeps_one_row_per_cluster_when_groups_exceed_block_size(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, make_near_duplicate_corpus()),
        SimilarityParams(bucket_limit=8, block_bytes=15_000),
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {
            (class_id,)
            for _, class_id, _ in brute_force_jaccard_join(make_near_duplicate_corpus())
        },
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "one"),
        (21, "  one\n"),
        (22, ""),
        (23, replace_random_words(generate_text(4, 200_000), 0, 100)),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows),
        ["class_id", "n_links", "node", "sketch", "follows", "rows"],
    )
    assert_rows_equal(
        cluster_similar_documents(docs_df), brute_force_jaccard_join(rows)
    )


def test_dedup_keeps_one_row_per_cluster(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [*make_edge_case_documents(), (3, None)]),
        ["follows", "rows", "leader"],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = set(make_edge_case_documents()) - {
        (2, generate_text(1, 120)),
        (None, generate_text(2, 80)),
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert cluster_similar_documents(make_documents_df(spark, [])).collect() == []
