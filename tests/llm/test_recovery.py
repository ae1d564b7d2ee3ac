"""Tests that results are unchanged after shuffle output is lost, as happens on executor failure."""

import pytest

from orderloom.llm import packing
from orderloom.llm.sharding import assign_shards
from orderloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import make_documents_df
from tests.llm.test_substring_dedup import make_overlapping_documents
from tests.support import assert_rows_equal

OPERATORS = {
    "packing": lambda df: packing.pack(df, "word_bpe_49k.json", 2, length=512).drop(
        "pieces"
    ),
    "sharding": lambda df: assign_shards(df, 3),
    "substring dedup": lambda df: remove_duplicate_substrings(df).drop("removed"),
}


def drop_first_output_of_each_shuffle(spark) -> int:
    """Unregister the first map output of each shuffle, forcing Spark to combine recomputed and original outputs."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    num_dropped = 0
    shuffles = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    for shuffle_id, status in spark._jvm.java.util.HashMap(shuffles).items():
        map_statuses = status.mapStatuses()
        if (
            len(map_statuses)
            and map_statuses[0]
            and tracker.containsShuffle(shuffle_id)
        ):
            status.removeMapOutput(0, map_statuses[0].location())
            num_dropped += 1
    tracker.incrementEpoch()
    return num_dropped


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_output_loss(spark, as_if_large, name):
    result_df = OPERATORS[name](
        make_documents_df(spark, make_overlapping_documents(0, 50))
    )
    expected = result_df.collect()
    assert drop_first_output_of_each_shuffle(spark)
    assert_rows_equal(result_df.collect(), expected)
