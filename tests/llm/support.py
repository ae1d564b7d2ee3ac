"""Synthetic test corpora and shared test helpers."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ko mi tu re sa lo ne vi du ga fe ché über".split()


def generate_text(seed: int, length: int) -> str:
    """Generate `length` words of synthetic text in which a few words are common and most are rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(length)
    )
    return "".join(
        word + rng.choice([" "] * 17 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new, unique words."""
    rng = random.Random(seed)
    words = split_words(text)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blank and very long texts, unusual characters, and duplicate texts, ids and rows."""
    return [
        (1, generate_text(1, 120)),
        (1, generate_text(1, 120)),
        (1, generate_text(2, 80)),
        (2, generate_text(1, 120)),
        (None, generate_text(3, 90)),
        (None, generate_text(2, 80)),
        (None, None),
        (3, None),
        (4, ""),
        (5, " \t\n\r\v\f "),
        (6, "one"),
        (-7, generate_text(4, 200_000)),
        (2**62, "ab" * 20_000),
        (
            8,
            "Cafe\u0301 ΟΔΟΣ İstanbul ﬁn 東京タワー 🙂👩‍👩‍👧 a\u00a0b c\u2028d e\x1cf \x85 it's 'LL ½ 12.5 \x00 ▁x",
        ),
        (
            9,
            "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s></s><unk>  two  spaces \n\n end ",
        ),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def with_extra_columns(df: DataFrame, column_names: Sequence[str] = ()) -> DataFrame:
    """Add columns that collide with operator column names, one that needs quoting, and a non-comparable map column."""
    default_names = [
        "row",
        "key",
        "key_id",
        "key_hash",
        "digest",
        "size",
        "count",
        "a.b c",
    ]
    extra_columns = [
        F.lit("mine").alias(name)
        for name in dict.fromkeys([*default_names, *column_names])
    ]
    return df.select(
        "*",
        *extra_columns,
        F.create_map(F.lit("k"), F.lit(None).cast("int")).alias("tags"),
    )


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
