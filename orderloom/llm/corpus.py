"""Readers for the tables in a corpus directory, and the composite key that identifies a document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_COLUMNS = ["key_id", "key_hash"]

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages table: ``page_id``, ``url`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> list[Column]:
    """Return the two non-null ``KEY_COLUMNS``, which identify and order documents even with duplicate or null ids.

    Documents sort by id, nulls last, with the text hash as a tiebreaker. Rows with the same id and
    text have the same key.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("key_id"),
        F.xxhash64("text", F.isnull("doc_id")).alias("key_hash"),
    ]


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` per ``doc_id``, dropping null ids, null or invalid labels, and ids whose labels conflict."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
        .drop("highest")
    )
