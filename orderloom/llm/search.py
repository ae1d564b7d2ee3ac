"""Exact BM25 top-k search over an inverted index sharded by document.

Each task indexes the documents it reads, so indexing needs no shuffle and no posting list is ever collected
in one place, even for the most common term. Shards are searched using corpus-wide statistics, so their scores
are comparable and merging their hits gives exact results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    list_array,
    map_batches,
    compute_text_columns,
    slice_by_bytes,
)
from orderloom.llm.wand import Bm25, Searcher, Shard, TopHits
from orderloom.llm.words import Words, byte_class, find_run_starts
from orderloom.operators.running import add_window_columns
from orderloom.operators.skew import counted_lookup_join
from orderloom.session import scoped_settings
from orderloom.workspace import checkpoint_reliably

# Approximate amount of text indexed per shard.
SHARD_BYTES = 16 * 2**20

# Terms per broadcast query block, at 16 bytes each. A block can exceed this by at most one query's terms.
BLOCK_TERMS = 2_000_000

# Fan-in of the tree aggregation that merges hits.
_MERGE_WIDTH = 256

_TERM_BYTES = byte_class(
    (ascii_lowercase + digits).encode() + bytes(range(0x80, 0x100))
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

_SHARD_SCHEMA = pa.schema(
    [
        (name, pa.list_(pa.int64() if name in ("doc_ids", "terms") else pa.int32()))
        for name in Shard._fields
    ]
)
_HITS_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("cost", pa.list_(pa.float64())),
        ("doc_id", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Index:
    """An inverted index stored as one row per shard, with the corpus's total document and term counts."""

    shards: DataFrame
    n_docs: int
    n_terms: int


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Index:
    """Index the full ``text`` of every row. A term is a lowercased run of letters, marks and digits.

    Null and empty texts count as documents but never match. Duplicate rows and ids are indexed as separate
    documents. Rows with a null ``doc_id`` are dropped because results could not identify them. Other columns
    are ignored.
    """

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], shard_bytes):
                shard = build_shard(
                    batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]
                )
                yield [list_array([len(column)], column) for column in shard]

    # Keep batches slightly smaller than a shard so that they rarely need to be split.
    with scoped_settings(
        docs.sparkSession, {BATCH_BYTES_CONFIG_KEY: shard_bytes * 9 // 10}
    ):
        shards = checkpoint_reliably(
            map_batches(
                _select_texts_with_id(docs, "doc_id"), index_shards, _SHARD_SCHEMA
            )
        )
    n_terms = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    totals = shards.agg(F.sum(F.size("lengths")), F.sum(n_terms)).first()
    return Index(shards, *(total or 0 for total in totals))


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text`` as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Each distinct term in the full query counts once, with IDF weight ``ln(1 + (N - n + 0.5) / (n + 0.5))`` when
    ``n`` of ``N`` documents contain it. Scores have six decimal places, and ties are broken by ascending id.

    A hit must contain at least one query term, so a null query, empty query or empty index gives no hits.
    Rows with the same ``query_id`` form one query, and rows with a null id are dropped. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    bm25 = Bm25(k1, b, index.n_terms / max(index.n_docs, 1) or 1)
    weighted_queries = add_window_columns(
        checkpoint_reliably(_weight_query_terms(queries, index)),
        [],
        ["query_id"],
        sums=["size"],
    )
    term_offset = F.col("running_size") - F.col("size")
    weighted_queries = checkpoint_reliably(
        weighted_queries.withColumn("block", F.floor(term_offset / block_terms))
    )

    block_hits = []
    for block_id in range((weighted_queries.agg(F.max("block")).first()[0] or 0) + 1):
        query_table = (
            weighted_queries.filter(F.col("block") == block_id)
            .select("query_id", "terms")
            .toArrow()
        )
        block = queries.sparkSession.sparkContext.broadcast(_QueryBlock.of(query_table))
        block_hits.append(
            checkpoint_reliably(
                _merged(
                    _top_hits_per_task(index.shards, block, bm25, k), index.shards, k
                )
            )
        )
        block.destroy()
    ranked_hits = reduce(DataFrame.union, block_hits).select(
        "query_id", F.posexplode("hits").alias("position", "hit")
    )
    return ranked_hits.select(
        "query_id",
        (F.col("position") + 1).alias("rank"),
        "hit.doc_id",
        F.abs("hit.cost").alias("score"),
    )


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize the texts into lowercase terms."""
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "),
        _TERM_BYTES,
    )


def build_shard(doc_ids: np.ndarray, texts: pa.Array) -> Shard:
    """Build one inverted index shard from the given documents."""
    chunks = (extract_terms(texts[row_slice]) for row_slice in slice_by_bytes(texts))
    hashes, lengths = map(
        np.concatenate,
        zip(*((words.hashes.view(np.int64), words.counts) for words in chunks)),
    )
    length_order = np.argsort(lengths, kind="stable")
    encoded = pa.array(hashes).dictionary_encode()
    terms = encoded.dictionary.to_numpy()
    term_order = np.argsort(terms)

    pairs = _invert_permutation(term_order)[encoded.indices.to_numpy()] << 32
    pairs |= np.repeat(_invert_permutation(length_order), lengths)
    pairs.sort()
    run_starts = find_run_starts(pairs)
    frequencies, pairs = np.diff(run_starts, append=len(pairs)), pairs[run_starts]
    lengths, posting_counts, postings, frequencies = (
        column.astype(np.int32)
        for column in (
            lengths[length_order],
            np.bincount(pairs >> 32),
            pairs,
            frequencies,
        )
    )
    return Shard(
        doc_ids[length_order],
        lengths,
        terms[term_order],
        posting_counts,
        postings,
        frequencies,
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _select_texts_with_id(df: DataFrame, name: str) -> DataFrame:
    texts = df.select(F.col(name).cast("long"), F.make_valid_utf8("text").alias("text"))
    return texts.filter(F.col(name).isNotNull())


def _weight_query_terms(queries: DataFrame, index: Index) -> DataFrame:
    """Return each query's ``terms`` that occur in the index, with their ``idf``, and the term count as ``size``."""

    def hash_terms(texts: pa.Array) -> list[pa.Array]:
        words = extract_terms(texts)
        return [list_array(words.counts, words.hashes.view(np.int64))]

    terms = compute_text_columns(
        queries.sparkSession,
        hash_terms,
        pa.schema([("terms", pa.list_(pa.int64()))]),
        "text",
    )["terms"]
    query_terms = _select_texts_with_id(queries, "query_id").select(
        "query_id", F.explode_outer(terms).alias("term")
    )
    query_terms = checkpoint_reliably(query_terms.dropna().distinct())

    posting_counts = index.shards.select(F.inline(F.arrays_zip("terms", "sizes"))).toDF(
        "term", "size"
    )
    posting_counts = counted_lookup_join(
        posting_counts,
        checkpoint_reliably(query_terms.select("term").distinct()),
        ["term"],
        "semi",
    )
    doc_freq = F.sum("size")
    weights = posting_counts.groupBy("term").agg(
        F.log1p((index.n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    return (
        counted_lookup_join(query_terms, checkpoint_reliably(weights), ["term"])
        .groupBy("query_id")
        .agg(
            F.collect_list(F.struct("term", "idf")).alias("terms"),
            F.count("*").alias("size"),
        )
    )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, each encoded as indices into the shared ``terms`` array."""

    query_ids: np.ndarray
    queries: list[np.ndarray]
    terms: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_QueryBlock":
        term_lists = table["terms"].combine_chunks()
        hashes, idf = (column.to_numpy() for column in term_lists.flatten().flatten())
        terms, first_indices, term_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        queries = [
            np.sort(query)
            for query in np.split(term_indices, np.cumsum(term_lists.value_lengths()))[
                :-1
            ]
        ]
        return cls(table["query_id"].to_numpy(), queries, terms, idf[first_indices])


def _top_hits_per_task(
    shards: DataFrame, block: Broadcast, bm25: Bm25, k: int
) -> DataFrame:
    """Return each task's top ``k`` hits per query. Score thresholds carry over between shards within a task."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        query_block: _QueryBlock = block.value
        top_hits = [TopHits(k) for _ in query_block.queries]
        for batch in batches:
            for row in zip(*batch.columns):
                searcher = Searcher(
                    Shard(*(cell.values.to_numpy() for cell in row)),
                    query_block.terms,
                    query_block.idf,
                    bm25,
                )
                searcher.search(query_block.queries, top_hits)
        yield [
            query_block.query_ids,
            [-hits.scores for hits in top_hits],
            [hits.doc_ids for hits in top_hits],
        ]

    return map_batches(shards, search_shards, _HITS_SCHEMA).select(
        "query_id",
        F.spark_partition_id().alias("branch"),
        F.arrays_zip("cost", "doc_id").alias("hits"),
    )


def _merged(hits: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """Tree-aggregate hits into the top ``k`` per query. ``cost`` is the negated score, so the best hits sort first."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    hits = hits.filter(F.size("hits") > 0)
    n_branches = shards.rdd.getNumPartitions()
    while n_branches > 1:
        hits = hits.groupBy(
            "query_id", F.floor(F.col("branch") / _MERGE_WIDTH).alias("branch")
        ).agg(top_k.alias("hits"))
        n_branches = -(-n_branches // _MERGE_WIDTH)
    return hits.select("query_id", "hits")
