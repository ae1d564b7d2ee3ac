"""Tests for histogram-sort sharding, which produces balanced shards with contiguous slots in a single shuffle."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from orderloom.llm.sharding import assign_shards, write_shards
from orderloom.session import scoped_settings
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    with_extra_columns,
)
from tests.support import assert_rows_equal

VARIABLE_LENGTH_DOCS = [
    (doc_id, f"{doc_id // 2} " + "é" * (doc_id // 2 * 37 % 300))
    for doc_id in range(6000)
]


def get_shard_sizes(rows: list[Row]) -> Counter:
    """Return the size of each shard in bytes, asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("shards", [1, 3, 8, 20])
def test_shards_are_balanced_and_colocate_duplicate_texts(spark, shards):
    rows = assign_shards(
        make_documents_df(spark, VARIABLE_LENGTH_DOCS), shards, group="text"
    ).collect()
    sizes = get_shard_sizes(rows)
    mean_size = sizes.total() / shards
    assert sorted(sizes) == list(range(shards))
    assert all(
        abs(size - mean_size) <= max(0.002 * mean_size, max(row.size for row in rows))
        for size in sizes.values()
    )
    assert len({(row.text, row.shard) for row in rows}) < 3000 + shards


def test_skewed_group_is_split_across_shards(spark):
    rows = [
        *VARIABLE_LENGTH_DOCS,
        *((10_000 + offset, "copy " * 60) for offset in range(3000)),
    ]
    sizes = get_shard_sizes(
        assign_shards(make_documents_df(spark, rows), 8, group="text").collect()
    )
    assert max(sizes.values()) < 1.005 * min(sizes.values())


def test_result_is_independent_of_partitioning(spark):
    expected = assign_shards(
        make_documents_df(spark, VARIABLE_LENGTH_DOCS, 2), 4
    ).collect()
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 50}):
        assert_rows_equal(
            assign_shards(make_documents_df(spark, VARIABLE_LENGTH_DOCS, 7), 4),
            expected,
        )


def test_written_shards_contain_all_documents(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, VARIABLE_LENGTH_DOCS), 4),
        str(tmp_path / "shards"),
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        VARIABLE_LENGTH_DOCS,
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()), ["shard", "slot", "part"]
    )
    result_df = assign_shards(docs_df, 4)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert set(get_shard_sizes(result_df.collect())) <= {0, 1, 2, 3}
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "mine", "mine")
        for doc_id, text in make_edge_case_documents()
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "size", "part", "key"), expected
    )


def test_identical_rows_are_assigned_to_one_shard(spark):
    assert list(
        get_shard_sizes(
            assign_shards(make_documents_df(spark, [(1, "x")] * 50), 4).collect()
        ).values()
    ) == [100]


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
