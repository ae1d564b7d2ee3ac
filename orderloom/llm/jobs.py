"""Runnable jobs that apply each operator, with its production settings, to a full table in a corpus directory.

Jobs whose operators produce large outputs report digests instead, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    bpe,
    packing,
    quality_classifier,
    quality_rules,
    search,
    token_counts,
)
from orderloom.llm.boosted_trees import Forest
from orderloom.llm.corpus import (
    get_consistent_labels,
    read_documents,
    read_labels,
    read_pages,
    text_or_empty,
)
from orderloom.llm.jaccard_join import SimilarityParams, cluster_similar_documents
from orderloom.llm.sharding import assign_shards
from orderloom.llm.substring_dedup import remove_duplicate_substrings
from orderloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from orderloom.operators.sieve import bloom_filter_join
from orderloom.workspace import checkpoint_reliably, new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the ids and the decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.floor(F.length("token_ids") / bpe.ID_BYTES).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = EOS_TOKEN_ID,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into training sequences, and report the sequence and offset of each document piece."""
    return build_piece_report(
        packing.pack(read_documents(spark, data_dir), tokenizer, end_id, length)
    ).drop("token_ids")


def similar_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster exact and near-duplicates, and report each document's cluster and number of similar documents."""
    return cluster_similar_documents(
        read_documents(spark, data_dir), SimilarityParams(threshold, shingle_words)
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts where the balance allows.

    The ``law`` column identifies this guarantee. Adding a shard moves every shard boundary, so ``grown_shard``,
    a row's shard after adding one, is unknown and left null.
    """
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), shards, group="text"
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


REPEATED_PASSAGES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), repeats AS (
        SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
        FROM windows
    ), judged AS (
        SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and report word counts and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), window
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def judge_documents(
    spark: SparkSession,
    data_dir: str,
    min_log_ratio: float = quality_rules.MIN_LOG_RATIO,
) -> DataFrame:
    """Evaluate the quality rules on every document, using documents labelled as good as the trusted reference."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality_rules.evaluate_quality(
        docs, get_trusted_documents(docs, read_labels(spark, data_dir)), min_log_ratio
    ).drop("text")


def related_documents(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Run a BM25 search, using the full text of each document whose id is divisible by ``every`` as a query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % every == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(docs), queries, k)


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PIECE_TOKENIZER,
    cache_dir: str | None = None,
    limit: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Count every document's tokens and flag those over the limit. Without ``cache_dir`` the cache starts empty."""
    cache_dir = cache_dir or new_scratch_path(spark, "token-counts")
    return token_counts.count_tokens(
        read_documents(spark, data_dir), tokenizer, cache_dir
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "cached",
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to similarity to the URLs those rules match."""
    return classify_urls(
        read_pages(spark, data_dir).select("page_id", "url"), URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict", "log_ratio", "log_odds")


def score_documents(
    spark: SparkSession, data_dir: str, min_score: float = quality_classifier.MIN_SCORE
) -> DataFrame:
    """Score every document's quality. About 20% of the labels are ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir)
    scored = quality_classifier.score(
        docs, train_quality_classifier(docs, read_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def get_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as good."""
    trusted_ids = checkpoint_reliably(
        get_consistent_labels(labels).filter(F.col("quality") == 1).select("doc_id")
    )
    return bloom_filter_join(
        docs.select(F.col("doc_id").cast("long"), "text"),
        trusted_ids,
        ["doc_id"],
        "semi",
    )


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> Forest:
    """Train the quality classifier, excluding the held-out labels."""
    return quality_classifier.train(docs, labels.filter(~_is_held_out()))


def build_piece_report(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with its token ids and their CRC-32 checksum."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
