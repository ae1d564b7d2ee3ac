"""Token counting with a cache keyed by content digest, so each distinct text is tokenized only once."""

import hashlib
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import compute_text_columns
from orderloom.llm.corpus import text_or_empty
from orderloom.llm.tokenizer_file import TokenizerFile
from orderloom.operators.sieve import bloom_filter_join
from orderloom.operators.skew import lookup_join
from orderloom.workspace import checkpoint_reliably, resolve_hadoop_path

_LIBRARY_BY_SUFFIX = {".json": tokenizers, ".model": sentencepiece}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` (excluding added special tokens) and a ``cached`` flag per row.

    Each text is normalised (by default, only invalid UTF-8 is repaired) and looked up by its SHA-256 digest.
    Each distinct cache miss is tokenized once and appended. The cache is a Parquet table partitioned by a
    fingerprint of the tokenizer file and library version, so a new tokenizer never reads stale counts.
    Partial or repeated appends are safe. Concurrent writers are not supported.

    Null text is treated as empty, and long text is not truncated. Rows with null or duplicate ids are preserved,
    empty input gives empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    file = TokenizerFile.read(spark, tokenizer_path)
    partition_dir = f"{cache_dir}/tokenizer={_tokenizer_fingerprint(file)}"
    content = normalise(text_or_empty())
    texts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.xxhash64("doc_id").alias("holder"),
        content.alias("content"),
    )
    digests = checkpoint_reliably(texts.drop("content"))

    distinct_digests = checkpoint_reliably(
        digests.groupBy("digest").agg(F.min("holder").alias("holder"))
    )
    cache_lookup = checkpoint_reliably(
        distinct_digests.join(
            _read_cached_counts(distinct_digests.select("digest"), partition_dir),
            "digest",
            "left",
        )
    )
    counts = cache_lookup.filter(F.col("n_tokens").isNotNull()).select(
        "digest", "n_tokens", F.lit(True).alias("cached")
    )
    cache_misses = cache_lookup.filter(F.col("n_tokens").isNull()).select(
        "digest", "holder"
    )
    if not cache_misses.isEmpty():
        new_counts = checkpoint_reliably(
            _compute_token_counts(
                bloom_filter_join(texts, cache_misses, ["digest", "holder"], "semi"),
                file,
            )
        )
        new_counts.write.parquet(partition_dir, mode="append")
        counts = counts.union(new_counts.withColumn("cached", F.lit(False)))
    return lookup_join(digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _tokenizer_fingerprint(file: TokenizerFile) -> str:
    if file.suffix not in _LIBRARY_BY_SUFFIX:
        raise ValueError(
            f"A tokenizer file must end in {' or '.join(_LIBRARY_BY_SUFFIX)}."
        )
    return hashlib.sha256(
        f"{file.digest} {_LIBRARY_BY_SUFFIX[file.suffix].__version__}".encode()
    ).hexdigest()


def _read_cached_counts(digests: DataFrame, partition_dir: str) -> DataFrame:
    """Read cached counts for ``digests``. The rest of the cache, possibly far larger, is scanned but not shuffled."""
    fs, path = resolve_hadoop_path(digests.sparkSession, partition_dir)
    fs.mkdirs(path)
    entries = digests.sparkSession.read.schema("digest binary, n_tokens long").parquet(
        partition_dir
    )
    return (
        bloom_filter_join(entries, digests, ["digest"], "semi")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _compute_token_counts(texts: DataFrame, file: TokenizerFile) -> DataFrame:
    def count_batch_tokens(contents: pa.Array) -> list[pa.Array]:
        encoded = contents.dictionary_encode()
        return [
            pa.array(
                _make_token_counter(file)(encoded.dictionary.to_pylist()), pa.int64()
            ).take(encoded.indices)
        ]

    columns = compute_text_columns(
        texts.sparkSession,
        count_batch_tokens,
        pa.schema([("n_tokens", pa.int64())]),
        "content",
    )
    return texts.withColumns(columns).select("digest", "n_tokens").distinct()


@lru_cache(maxsize=1)
def _make_token_counter(file: TokenizerFile) -> Callable[[list[str]], list[int]]:
    """Build a token counter. It is single-threaded, since Spark already runs one task per core."""
    if file.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=file.content.value)
        return lambda texts: [len(processor.encode(text)) for text in texts]
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
