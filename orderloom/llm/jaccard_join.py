"""Self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. The Chosen Path algorithm then builds groups of candidate matches,
and only those texts are re-read and verified exactly. There are therefore no false positives, and the
output has one row per document regardless of the number of similar pairs.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import compute_text_columns
from orderloom.llm.chosen_paths import BUCKET_LIMIT, find_candidate_links
from orderloom.llm.corpus import KEY_COLUMNS, document_key
from orderloom.llm.exact_links import BLOCK_BYTES, find_exact_links
from orderloom.llm.shingles import hash_shingles, compute_minhash_sketches
from orderloom.operators.components import connected_components
from orderloom.operators.sieve import bloom_filter_join
from orderloom.operators.skew import counted_lookup_join
from orderloom.workspace import checkpoint_reliably


@dataclass(frozen=True)
class SimilarityParams:
    """Parameters for the Jaccard similarity join.

    Two texts are linked if their sets of ``shingle_words``-word shingles reach the Jaccard ``threshold``.
    ``recall`` is the worst-case probability of finding a link; for most links it is much higher. ``bucket_limit``
    and ``block_bytes`` limit how much data is compared at once, and do not change what counts as a link.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    bucket_limit: int = BUCKET_LIMIT
    block_bytes: int = BLOCK_BYTES


def cluster_similar_documents(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's ``class_id``, and ``n_links``, the number of other similar rows.

    A cluster is a connected component of linked rows, identified by its smallest id. Words are split on ASCII
    whitespace and not normalized. Texts are never truncated, and one shorter than a shingle is a single shingle.

    Null or blank texts match nothing. Rows with null or duplicate ids are included, so duplicate rows link to
    each other; a cluster with only null ids has a null ``class_id``. Empty input produces empty output, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    clustered = _assign_clusters(docs, params, count_links=True)
    return clustered.select(
        "doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster of :func:`cluster_similar_documents`.

    Rows with the same id and text are deduplicated even if the text is blank.
    """
    is_non_leader = F.struct(*KEY_COLUMNS) != F.struct(
        *(F.col(f"leader.{name}") for name in KEY_COLUMNS)
    )
    clustered = _assign_clusters(docs, params, count_links=False)
    key_stats = clustered.groupBy(KEY_COLUMNS).agg(
        F.max(is_non_leader).alias("follows"), F.count("*").alias("rows")
    )
    duplicate_keys = checkpoint_reliably(
        key_stats.filter(F.col("follows") | (F.col("rows") > 1))
    )

    keyed_docs = docs.select(*document_key(), F.struct("*").alias("row"))
    deduped = bloom_filter_join(keyed_docs, duplicate_keys, KEY_COLUMNS, "anti")
    duplicate_leader_keys = duplicate_keys.filter(~F.col("follows"))
    if not duplicate_leader_keys.isEmpty():
        deduped = deduped.union(
            bloom_filter_join(
                keyed_docs, duplicate_leader_keys, KEY_COLUMNS, "semi"
            ).dropDuplicates(KEY_COLUMNS)
        )
    return deduped.select("row.*")


def _assign_clusters(
    docs: DataFrame, params: SimilarityParams, count_links: bool
) -> DataFrame:
    """Return each row's id, key, ``leader`` (the id and key of its cluster's first row by key) and ``n_links``."""
    sketched_docs = checkpoint_reliably(_sketch_documents(docs, params.shingle_words))
    doc_ref = F.struct(*KEY_COLUMNS, "doc_id")
    nodes = checkpoint_reliably(
        sketched_docs.filter(F.col("sketch").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(doc_ref).alias("first"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidate_links = find_candidate_links(
        nodes, params.threshold, params.recall, params.bucket_limit
    )
    candidate_groups = _add_root_nodes(connected_components(candidate_links))

    nodes = nodes.drop("sketch")
    candidate_keys = checkpoint_reliably(
        nodes.join(candidate_groups, "node").select(
            "first.key_id", "first.key_hash", "node", "root", "copies"
        )
    )
    texts = bloom_filter_join(
        docs.select(*document_key(), "text"), candidate_keys, KEY_COLUMNS
    )
    texts = texts.select(
        F.col("root").alias("hood"), "node", "copies", "text"
    ).dropDuplicates(["node"])
    links = checkpoint_reliably(
        find_exact_links(
            texts,
            params.threshold,
            params.shingle_words,
            params.block_bytes,
            count_links,
        )
    )

    linked_nodes = checkpoint_reliably(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .filter(F.col("n_links") > 0)
        .join(connected_components(links.select("node", "other")), "node", "left")
        .select("digest", "first", "n_links", F.coalesce("root", "node").alias("root"))
    )
    leaders = checkpoint_reliably(
        linked_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    )
    clusters = checkpoint_reliably(
        counted_lookup_join(linked_nodes, leaders, ["root"]).select(
            "digest", "leader", "n_links"
        )
    )
    return counted_lookup_join(
        sketched_docs.drop("sketch"), clusters, ["digest"], "left"
    ).select(
        "doc_id",
        *KEY_COLUMNS,
        F.coalesce("leader", doc_ref).alias("leader"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> list[list]:
        hashes, counts = hash_shingles(texts, shingle_words)
        return [
            [
                sketch.tobytes() if count else None
                for sketch, count in zip(
                    compute_minhash_sketches(hashes, counts), counts
                )
            ]
        ]

    columns = compute_text_columns(
        docs.sparkSession,
        compute_sketches,
        pa.schema([("sketch", pa.binary())]),
        "text",
    )
    digest = F.unhex(F.sha2("text", 224)).alias("digest")
    return docs.select(
        "doc_id", *document_key(), digest, columns["sketch"].alias("sketch")
    )


def _add_root_nodes(components: DataFrame) -> DataFrame:
    return components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )
