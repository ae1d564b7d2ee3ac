"""Token counts and frequencies for free-text order notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import count_tokens, tokens, words
from orderloom.operators.frequent import approx_frequent_values


def explode_tokens(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per token, in the column ``value``."""
    return df.select(F.explode(tokens(F.col(column))).alias("value"))


def count_total_tokens(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the total ``token_count`` across all lines, including duplicates."""
    return df.agg(
        F.coalesce(F.sum(count_tokens(F.col(column))), F.lit(0)).alias("token_count")
    )


def compute_token_frequencies(notes: DataFrame) -> DataFrame:
    """Count the occurrences of each non-empty token and the lines and files that contain it.

    Each line emits its distinct words followed by all its words, so per-token line counts can be
    computed without shuffling line numbers.
    """
    tokenized = notes.withColumn("words", words(F.col("line_text"))).withColumn(
        "distinct", F.array_distinct("words")
    )
    line_tokens = tokenized.select(
        "file_name",
        F.size("distinct").alias("firsts"),
        F.concat("distinct", "words").alias("both"),
    )
    line_tokens = line_tokens.select(
        "file_name", "firsts", F.posexplode("both").alias("position", "token")
    )
    in_distinct_prefix = F.col("position") < F.col("firsts")
    return (
        line_tokens.groupBy("token", "file_name")
        .agg(
            F.count_if(~in_distinct_prefix).alias("occurrences"),
            F.count_if(in_distinct_prefix).alias("line_count"),
        )
        .groupBy("token")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("file_count"),
        )
    )


def find_frequent_tokens(
    notes: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find all tokens with a relative frequency of at least ``min_share``, and none below ``min_share - error``.

    ``occurrences`` overestimates by at most ``error`` times the total token count. The full vocabulary is
    never shuffled or held in memory.
    """
    note_tokens = notes.select(F.explode(words(F.col("line_text"))).alias("token"))
    return approx_frequent_values(note_tokens, "token", min_share, error).drop("share")
