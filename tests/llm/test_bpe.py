"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import bpe
from orderloom.llm.bulk_bpe import BulkCodec
from tests.llm.support import (
    make_documents_df,
    encode_with_reference,
    library_tokenizer,
    make_edge_case_documents,
    tokenizer_path,
    with_extra_columns,
)
from tests.support import assert_rows_equal

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = st.one_of(
    st.text(),
    st.text(st.characters(max_codepoint=0x24F), max_size=6).map(" {} ".format),
    st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "'s",
            "'",
            "aaaa",
            "The",
            ".,!",
            "<|endoftext|>",
            "\u0301",
            "Σ",
            "İ",
        ]
    ),
)


@cache
def codec(name: str, kind: type = bpe.Codec) -> bpe.Codec:
    return kind(Path(tokenizer_path(name)).read_bytes())


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert bpe.merge_symbols([1, 2, 3], {(1, 2): 1, (2, 3): 0}, [23, 12]) == [1, 23]
    assert bpe.merge_symbols([1, 1, 1], {(1, 1): 0}, [11]) == [11, 1]
    assert bpe.merge_symbols([1, 1, 1, 1], {(1, 1): 0, (11, 11): 1}, [11, 1111]) == [
        1111
    ]
    assert bpe.merge_symbols([], {}, []) == []


@pytest.mark.parametrize("kind", [bpe.Codec, BulkCodec])
@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300)
@given(st.lists(FRAGMENTS).map("".join))
def test_encode_matches_reference_for_arbitrary_text(name, kind, text):
    assert codec(name, kind).encode(pa.array([text])).to_pylist() == [
        bpe.pack_ids(encode_with_reference(name, text))
    ]


@pytest.mark.parametrize("kind", [bpe.Codec, BulkCodec])
def test_encode_matches_reference_for_latin_characters(kind):
    texts = [
        f"{char} {char}s A{char}b{char}{char}. .{char}"
        for char in map(chr, range(0x370))
    ]
    expected = [
        bpe.pack_ids(encode_with_reference(VOCABULARIES[0], text)) for text in texts
    ]
    assert codec(VOCABULARIES[0], kind).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("room", [2, 100])
@pytest.mark.parametrize("name", VOCABULARIES)
def test_cache_distinguishes_word_from_piece_with_same_spelling(
    name, room, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHED_WORDS", room)
    # Intentional mojibake: the second word is the byte-level vocabulary's representation of the first.
    text = "é Ã© é. Ã©. Word word, word"
    assert codec(name).encode(pa.array([text])).to_pylist() == [
        bpe.pack_ids(encode_with_reference(name, text))
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
def test_decode_matches_reference_for_arbitrary_ids(name, ids):
    expected = library_tokenizer(name).decode(ids, skip_special_tokens=False)
    assert codec(name).decode(pa.array([bpe.pack_ids(ids), None])).to_pylist() == [
        expected,
        "",
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_handles_edge_cases_and_column_name_collisions(spark, name):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()), ["token_ids", "decoded"]
    )
    encoded = [
        (doc_id, encode_with_reference(name, text))
        for doc_id, text in make_edge_case_documents()
    ]
    decode = library_tokenizer(name).decode
    expected = [
        (doc_id, bpe.pack_ids(ids), decode(ids, skip_special_tokens=False), "mine")
        for doc_id, ids in encoded
    ]
    result_df = bpe.round_trip(docs_df, name)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "decoded", "row"), expected
    )


def test_byte_level_round_trip_is_lossless(spark):
    name = "byte_bpe_50k.json"
    result_df = bpe.decode(
        bpe.encode(make_documents_df(spark, make_edge_case_documents()), name).drop(
            "text"
        ),
        name,
    )
    assert_rows_equal(
        result_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in make_edge_case_documents()],
    )


def test_handles_empty_input(spark):
    assert bpe.round_trip(make_documents_df(spark, []), VOCABULARIES[0]).collect() == []


def test_rejects_unsupported_tokenizer():
    definition = json.loads(Path(tokenizer_path(VOCABULARIES[0])).read_bytes())
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(definition).encode())
