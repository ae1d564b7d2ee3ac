"""Test skew-safe joins, window operations and quantiles against their standard equivalents."""

import statistics
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from orderloom.operators.frequent import approx_frequent_values
from orderloom.operators.order_join import aggregate_order_lines
from orderloom.operators.quantiles import exact_medians, exact_quantiles
from orderloom.operators.ranges import explode_range
from orderloom.operators.running import add_window_columns
from orderloom.operators.skew import (
    skew_join,
    counted_lookup_join,
    find_skewed_keys,
    is_skewed_key,
    lookup_join,
    compute_salt,
)
from orderloom.schemas import record
from orderloom.session import scoped_settings
from tests.support import assert_rows_equal, make_df


def make_skewed_df(spark, skewed_key, value_col, num_rows=600, seed=0):
    """Build a DataFrame where about a third of the rows have ``skewed_key`` and a tenth have a null key."""
    rng = Random(seed)
    keys = rng.choices(
        [skewed_key, None, *range(100)], [57, 17, *[1] * 100], k=num_rows
    )
    rows = [
        {"key": key, "id": row_id, value_col: rng.randrange(200)}
        for row_id, key in enumerate(keys)
    ]
    return make_df(
        spark, record(key=LongType(), id=LongType(), **{value_col: LongType()}), rows
    )


def largest_partition_share(df):
    sizes = Counter(df.select(F.spark_partition_id()).collect()).values()
    return max(sizes) / sum(sizes)


def test_skewed_keys_are_detected_per_table(spark, as_if_large):
    tables = [make_skewed_df(spark, 1, "a"), make_skewed_df(spark, 2, "b").dropna()]
    skewed_keys = [
        {row.key for row in table.filter(is_skewed_key(["key"], hashes)).collect()}
        for table, hashes in zip(tables, find_skewed_keys(["key"], *tables))
    ]
    assert skewed_keys == [{1, None}, {2}]


def test_more_shuffle_partitions_lower_the_salting_threshold(spark, as_if_large):
    df = spark.range(10**6).selectExpr(
        "if(id % 1000 = 0, -1, if(id % 3 = 0, -2, id)) AS key", "id"
    )
    assert [
        list(salt_counts.values()) for salt_counts in find_skewed_keys(["key"], df)
    ] == [[8]]
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2000}):
        (salt_counts,) = find_skewed_keys(["key"], df)
        (uniform_salt_counts,) = find_skewed_keys(
            ["key"], df.selectExpr("id % 5000 AS key")
        )
    salted_groups = df.withColumn(
        "salt", compute_salt(df, ["key"], salt_counts)
    ).groupBy(F.least("key", F.lit(0)))
    assert_rows_equal(
        salted_groups.agg(F.count_distinct("salt")),
        [(-2, 2000), (-1, min(salt_counts.values())), (0, 1)],
    )
    assert 16 <= min(salt_counts.values()) <= 64
    assert len(uniform_salt_counts) <= 4 * 2000


@pytest.mark.parametrize("right_heavy_key", [1, 2])
def test_skew_join_matches_standard_join(spark, as_if_large, right_heavy_key):
    left = make_skewed_df(spark, 1, "a").drop("id")
    right = make_skewed_df(spark, right_heavy_key, "b", seed=1).drop("id")
    assert_rows_equal(
        skew_join(left, right, ["key"]), left.join(right, "key").collect()
    )


@pytest.mark.parametrize("join", [lookup_join, counted_lookup_join])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("heavy_key", [1, 2])
def test_lookup_join_matches_standard_join(spark, as_if_large, join, how, heavy_key):
    df = make_skewed_df(spark, heavy_key, "a")
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS b")
    assert_rows_equal(
        join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how).collect()
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr("id div 6400 AS key")
    keys_df = spark.range(10).toDF("key")
    assert largest_partition_share(duplicates_df.join(keys_df, "key")) == 1
    assert largest_partition_share(skew_join(duplicates_df, keys_df, ["key"])) < 0.5
    assert largest_partition_share(skew_join(keys_df, duplicates_df, ["key"])) < 0.5


def test_skew_join_rejects_mismatched_key_types(spark):
    keys_df = spark.range(3).toDF("key")
    with pytest.raises(TypeError, match="same types"):
        skew_join(keys_df, keys_df.select(F.col("key").cast("int")), ["key"])


def test_aggregate_order_lines_avoids_join_explosion(spark):
    lines = spark.range(10**6).selectExpr(
        "id div 1000000 AS order_id", "0.01D AS total_price"
    )
    orders = spark.range(10**6).selectExpr(
        "id div 1000000 AS order_id", "'Ostby' AS city"
    )
    assert_rows_equal(
        aggregate_order_lines(lines, orders, ["city"]).select(
            "city", "line_count", "ticks"
        ),
        [("Ostby", 10**12, 1e14)],
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_add_window_columns_matches_native_window_functions(spark, as_if_large, group):
    df = make_skewed_df(spark, 1, "a")
    window = Window.partitionBy(*group).orderBy("id")
    expected = df.select(
        "*",
        F.sum("a").over(window),
        F.sum("a").over(Window.partitionBy(*group)),
        F.lead("a").over(window),
    )
    assert_rows_equal(
        add_window_columns(df, group, ["id"], sums=["a"], leads=["a"]),
        expected.collect(),
    )


def test_medians_are_exact(spark, as_if_large):
    df = make_skewed_df(spark, 1, "a")
    groups = df.groupBy("key").agg(F.collect_list("a")).collect()
    assert_rows_equal(
        exact_medians(df, ["key"], "a"),
        [(key, statistics.median(values)) for key, values in groups],
    )


def test_exact_quantiles_do_not_interpolate(spark, as_if_large):
    probabilities = {
        "fifth": Fraction(1, 5),
        "above_fifth": Fraction(201, 1000),
        "all": Fraction(1),
    }
    assert_rows_equal(
        exact_quantiles(spark.range(1, 101), [], "id", probabilities), [(20, 21, 100)]
    )


def test_approx_frequent_values_stay_within_error_bounds(spark):
    df = spark.range(0, 200_000, 1, 5).select(
        F.floor(F.pow(10**6, F.pmod(F.hash("id"), 10**6) / 10**6)).alias("v")
    )
    exact_counts = Counter(row.v for row in df.collect())
    approx_counts = dict(
        approx_frequent_values(df, "v", share=0.01, error=0.002).drop("share").collect()
    )
    assert len(exact_counts) > 50_000
    assert {value for value, count in exact_counts.items() if count >= 2000} <= set(
        approx_counts
    )
    assert all(
        1600 <= exact_counts[value] <= estimate <= exact_counts[value] + 400
        for value, estimate in approx_counts.items()
    )


def test_explode_range_is_complete_across_block_boundaries(spark):
    ends = [None, -2, 0, 1, 4, 5, 8, 9, 9]
    df = make_df(spark, record(last=IntegerType()), [{"last": end} for end in ends])
    expected = [(end, value) for end in ends for value in range(1, (end or 0) + 1)]
    assert_rows_equal(explode_range(df, "last", block=4), expected)
