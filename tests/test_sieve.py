"""Test Bloom filter joins against standard Spark joins."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators.sieve import split_by_bloom_filter, bloom_filter_join
from orderloom.session import BROADCAST_ROWS, scoped_settings
from tests.support import assert_rows_equal

KEYS = ["key", "name"]


def with_name_key(df):
    return df.withColumn("name", F.col("key").cast("string"))


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limit", [1000, 50, 3, 1], ids=["broadcast", "filter", "crowded filter", "shuffle"]
)
def test_all_join_strategies_match_standard_join(spark, as_if_large, how, limit):
    skewed_key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id END AS key"
    df = with_name_key(spark.range(3000).selectExpr("id % 5 AS value", skewed_key_expr))
    lookup_df = with_name_key(
        spark.range(0, 2800, 7).selectExpr("nullif(id, 0) AS key", "-id AS other")
    )
    with scoped_settings(spark, {BROADCAST_ROWS.name: limit}):
        assert_rows_equal(
            bloom_filter_join(df, lookup_df, KEYS, how),
            df.join(lookup_df, KEYS, how).collect(),
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(480_000), spark.range(0, 480_000, 10), ["id"], blocks=1000
    )
    assert candidates_df.filter("id % 10 = 0").count() == 48_000
    assert candidates_df.filter("id % 10 > 0").count() < 0.02 * 432_000
    assert candidates_df.count() + unmatched_df.count() == 480_000


def test_bloom_filter_join_rejects_mismatched_key_types(spark):
    int_keys_df = spark.range(100).select(F.col("id").cast("int"))
    with scoped_settings(spark, {BROADCAST_ROWS.name: 10}), pytest.raises(TypeError):
        bloom_filter_join(spark.range(1000), int_keys_df, ["id"])
