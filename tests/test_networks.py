"""Test baskets, frequent itemsets, PageRank and connected components against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderloom.operators.baskets import MAX_SHORT_ORDER_LINES, Baskets
from orderloom.operators.components import connected_components
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.plans.products import product_centrality
from orderloom.reports import products
from orderloom.schemas import record
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_df,
    get_test_data_dir,
    make_lines_df,
)


def make_random_baskets():
    """Build short and long baskets with a frequent 5-itemset, isolated products and products unique to long baskets."""
    rng = Random(3)
    baskets = [rng.sample(range(-2, 40), rng.choice([1, 2, 3, 5])) for _ in range(90)]
    baskets += [[1, 2, 3, 4, 2**40] for _ in range(4)]
    baskets += [rng.sample(range(-2, 50), 12) for _ in range(7)]
    return [*baskets, [77], [78] * 9, [5, 5, 6]]


def baskets_to_lines_df(spark, baskets):
    rows = [
        {"order_id": order, "product_id": product}
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    return make_lines_df(
        spark,
        *rows,
        {"order_id": 0},
        {"product_id": 1},
        {"product_id": 77},
        {"order_id": -1},
    )


def count_itemsets(baskets, sizes):
    return Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(set(basket)), size)
    )


def reference_centrality(baskets, steps):
    adjacency = defaultdict(dict)
    for (src, dst), weight in count_itemsets(baskets, [2]).items():
        adjacency[src][dst] = adjacency[dst][src] = weight
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(steps):
        contributions = {
            node: scores[node] / sum(adjacency[node].values()) for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in adjacency[node].items()
            )
            for node in adjacency
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]


@pytest.mark.parametrize(
    ("short_order_lines", "min_baskets"),
    [(MAX_SHORT_ORDER_LINES, 3), (5, 3), (5, 1), (0, 2)],
)
def test_frequent_pairs_are_exact_for_any_long_order_threshold(
    spark, as_if_large, short_order_lines, min_baskets
):
    baskets = make_random_baskets()
    counts = count_itemsets(baskets, [1, 2])
    expected = [
        (*pair, support, support * len(baskets) / (counts[pair[:1]] * counts[pair[1:]]))
        for pair, support in counts.items()
        if len(pair) == 2 and support >= min_baskets
    ]
    result = products.find_frequent_pairs(
        Baskets.of(baskets_to_lines_df(spark, baskets), short_order_lines), min_baskets
    )
    assert_rows_equal(result, expected)


def test_blockwise_pairing_of_long_baskets_counts_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr("orderloom.operators.baskets.BLOCK_PRODUCTS", 4)
    baskets = [range(start, start + 25) for start in range(4)]
    expected = [
        (*pair, support)
        for pair, support in count_itemsets(baskets, [2]).items()
        if support >= 2
    ]
    assert_rows_equal(
        Baskets.of(baskets_to_lines_df(spark, baskets), 5).frequent_pairs(2), expected
    )


def test_infrequent_products_are_pruned_before_pairing(spark):
    baskets = Baskets.of(
        baskets_to_lines_df(
            spark,
            [[1000, 1001, *range(start, start + 50)] for start in (100, 200, 300)],
        )
    )
    assert_rows_equal(baskets.without_rare_products(2).short_pairs(), [(1000, 1001, 3)])


def test_finds_frequent_itemsets_of_all_sizes(spark):
    baskets = make_random_baskets()
    lines = baskets_to_lines_df(spark, baskets)
    expected = [
        (list(itemset), count)
        for itemset, count in count_itemsets(baskets, range(2, 13)).items()
        if count >= 3
    ]
    assert max(len(itemset) for itemset, _ in expected) == 5
    assert_rows_equal(
        find_frequent_itemsets(lines, Baskets.of(lines, 5).frequent_pairs(3), 3),
        expected,
    )


@pytest.mark.parametrize("short_order_lines", [MAX_SHORT_ORDER_LINES, 5, 0])
def test_centrality_is_exact_for_any_long_order_threshold(
    spark, as_if_large, short_order_lines
):
    baskets = make_random_baskets()
    result = products.compute_centrality(
        Baskets.of(baskets_to_lines_df(spark, baskets), short_order_lines), steps=3
    )
    assert_rows_equal(result, reference_centrality(baskets, steps=3))


def test_centrality_matches_reference_on_sample_data(spark):
    data_dir = get_test_data_dir("sf0.01")
    query = "SELECT list(product_id) FROM order_lines WHERE order_id NOTNULL AND product_id NOTNULL GROUP BY order_id"
    baskets = [basket for (basket,) in connect_duckdb(data_dir).sql(query).fetchall()]
    assert_rows_equal(
        product_centrality(spark, data_dir), reference_centrality(baskets, steps=20)
    )


def test_centrality_without_baskets_is_empty(spark, empty_dir):
    assert product_centrality(spark, empty_dir, steps=2).isEmpty()


def test_large_order_is_counted_without_materializing_all_pairs(spark):
    large_order_df = spark.range(100_000).select(
        F.lit(-5).cast("long").alias("order_id"), F.col("id").alias("product_id")
    )
    lines = large_order_df.union(
        baskets_to_lines_df(spark, [[1, 2], [1, 2], [3, 4]]).select(
            large_order_df.columns
        )
    )
    baskets = Baskets.of(lines)
    assert_rows_equal(baskets.frequent_pairs(3), [(1, 2, 3)])
    scores = (
        products.compute_centrality(baskets, steps=1)
        .groupBy("neighbours")
        .agg(F.count("*"), F.sum("score"))
    )
    assert_rows_equal(scores, [(99_999, 100_000, 1.0)])


def reference_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = Random(5)
    shuffled_nodes = rng.sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(150)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2100, node) for node in range(2000, 2200)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(130)] + [
        (5000, 5000),
        (1, 0),
        (0, 1),
    ]
    edges_df = make_df(
        spark,
        record(one=LongType(), other=LongType()),
        [{"one": src, "other": dst} for src, dst in edges],
    )
    assert_rows_equal(
        connected_components(edges_df), reference_connected_components(edges)
    )
