"""Jobs over the free-text order notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import tokens
from orderloom.reports import notes
from orderloom.sources.files import read_text
from orderloom.sources.tables import read_table

_TOKENS_SQL = "if(regexp_full_match(line_text, ' +'), [], string_split(rtrim(line_text, ' '), ' '))"


def token_count(spark: SparkSession, path: str) -> DataFrame:
    """Count the space-separated tokens in plain text files."""
    return notes.count_total_tokens(read_text(spark, path), "value")


def tokens_to_table(
    spark: SparkSession, data_dir: str | None = None, path: str | None = None
) -> DataFrame:
    """Tokenize the notes in ``data_dir`` or the text files at ``path`` into a ``value`` column, one row per token."""
    if (data_dir is None) == (path is None):
        raise ValueError("Give either a data folder or the path of text files.")
    if path is not None:
        return notes.explode_tokens(read_text(spark, path), "value")
    return notes.explode_tokens(read_table(spark, data_dir, "note_lines"), "line_text")


TOKENS_TO_TABLE_SQL = f"SELECT unnest({_TOKENS_SQL}) AS value FROM note_lines"


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token in the notes with its file name, line number and zero-based position in the line."""
    exploded_tokens = F.posexplode(tokens(F.col("line_text"))).alias(
        "position", "token"
    )
    return read_table(spark, data_dir, "note_lines").select(
        "file_name", "line_no", exploded_tokens
    )


TOKEN_POSITIONS_SQL = f"""
SELECT file_name, line_no, CAST(unnest(range(len(tokens))) AS INT) AS position, unnest(tokens) AS token
FROM (SELECT *, {_TOKENS_SQL} AS tokens FROM note_lines)
"""


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences in the notes, and the distinct lines and files that contain it."""
    return notes.compute_token_frequencies(read_table(spark, data_dir, "note_lines"))


TOKEN_FREQUENCIES_SQL = """
SELECT token, count(*) AS occurrences, count(DISTINCT (file_name, line_no)) AS line_count,
       count(DISTINCT file_name) AS file_count
FROM (SELECT *, unnest(string_split(line_text, ' ')) AS token FROM note_lines)
WHERE token <> '' GROUP BY token
"""


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Estimate which tokens have a relative frequency of at least ``share``, without counting the whole vocabulary."""
    return notes.find_frequent_tokens(
        read_table(spark, data_dir, "note_lines"), share, error=share / 10
    )
