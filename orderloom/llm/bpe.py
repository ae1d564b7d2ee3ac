"""Byte-pair encoding (BPE) and decoding for vocabularies in the JSON format of the ``tokenizers`` library.

Token ids are serialized as little-endian unsigned 32-bit integers, the layout that training data loaders
memory-map. The transforms are row-wise and need no shuffle: row ids may be null or duplicated, null input
is treated as empty, text is never truncated, and an empty DataFrame produces an empty result. Other columns
pass through unchanged, unless an output column replaces one with the same name.
"""

import json
import re
import struct
from collections.abc import Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderloom.llm.batches import list_array, compute_text_columns
from orderloom.llm.tokenizer_file import TokenizerFile

ID_BYTES = 4

# Each worker caches token ids for up to this many short words and pre-tokens, using about 80 MB.
CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64

# Code points below the combining marks never compose, so words made of them can be normalized per character.
_PLAIN_CODE_POINTS = 0x250

_TOKEN_IDS_FIELD = pa.field("token_ids", pa.binary())
_DECODED_FIELD = pa.field("decoded", pa.string())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Special tokens in the text are recognized, but none are added."""
    file = TokenizerFile.read(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [Codec.load(file).encode(texts)]

    return docs.withColumns(
        compute_text_columns(
            docs.sparkSession, encode_batch, pa.schema([_TOKEN_IDS_FIELD]), "text"
        )
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Special tokens are kept and unknown ids are skipped."""
    file = TokenizerFile.read(df.sparkSession, tokenizer_path)

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        return [Codec.load(file).decode(token_ids)]

    return df.withColumns(
        compute_text_columns(
            df.sparkSession, decode_batch, pa.schema([_DECODED_FIELD]), "token_ids"
        )
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass to show each text as the model would see it."""
    file = TokenizerFile.read(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        codec = Codec.load(file)
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return docs.withColumns(
        compute_text_columns(
            docs.sparkSession,
            round_trip_batch,
            pa.schema([_TOKEN_IDS_FIELD, _DECODED_FIELD]),
            "text",
        )
    )


def merge_symbols(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, until no mergeable pair remains. Runs in O(n log n).

    Symbols are stored in a doubly linked list, and the heap uses lazy deletion: a merge leaves the entries for
    its old neighbors in place, and an entry is skipped as stale if the pair at its position no longer has that rank.
    """
    get_rank = ranks.get
    heap = [
        (rank, position)
        for position, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The last node is a sentinel for both ends of the list.
    nodes = [*symbols, None]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(nodes) + 1))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged_id = nodes[left] = merged_ids[rank]
        nodes[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((nodes[prev_index[left]], merged_id))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged_id, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in nodes if symbol is not None]


class Codec:
    """Worker-side BPE encoder and decoder for a single vocabulary.

    Normalization and pre-tokenization depend on Unicode tables, so they are delegated to the ``tokenizers``
    library to match its output on every character. Results are computed once per character for Latin letters
    and punctuation, and once per word for other text. Merging and decoding are implemented here.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        empty_vocab_overrides = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (self._ids[left], self._ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = [self._ids[left + right] for left, right in merges]

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # If the tokenizer drops whitespace, text can be encoded word by word, and most words are cache hits.
        self._by_word = self._pieces(f" {ascii_lowercase}  b\tc\nd\ve\ff\r") == [
            ascii_lowercase,
            *"bcdef",
        ]
        self._known: dict[bytes | str, bytes] = {}
        self._spellings = {
            char: self._spelling(char) for char in map(chr, range(_PLAIN_CODE_POINTS))
        }
        self._plain = {char for char, symbols in self._spellings.items() if symbols}
        self._spaced = [
            symbols if char.isalpha() else f" {symbols} "
            for char, symbols in self._spellings.items()
        ]

        self._to_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (self._ids | self._special).items()
        }
        token_to_bytes = _decode_byte_level_token if self._to_bytes else str.encode
        token_bytes = [
            token_to_bytes(id_to_token[token_id]) if token_id in id_to_token else None
            for token_id in range(max(id_to_token) + 2)
        ]
        self._strings = pa.array(token_bytes, pa.binary())

    @classmethod
    @lru_cache(maxsize=1)
    def load(cls, file: TokenizerFile) -> "Codec":
        """Return the codec for a tokenizer file, cached per worker."""
        return cls(file.content.value)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into serialized token ids."""
        texts = texts.fill_null("")
        if not self._by_word:
            return pa.array(
                map(self._encode_one, texts.cast(pa.binary()).to_pylist()), pa.binary()
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode token ids to text. Tokens are concatenated as bytes for a byte-level decoder, or else joined by spaces."""
        rows = token_ids.fill_null(b"").to_pylist()
        ids = np.minimum(np.frombuffer(b"".join(rows), "<u4"), len(self._strings) - 1)
        lengths = np.array([len(row) // ID_BYTES for row in rows])
        tokens = self._strings.take(ids)
        if tokens.null_count:
            row_indices = np.repeat(np.arange(len(rows)), lengths)
            lengths = np.bincount(
                row_indices[tokens.is_valid().to_numpy(zero_copy_only=False)],
                minlength=len(rows),
            )
        joined = pc.binary_join(
            list_array(lengths, tokens.drop_null()), b"" if self._to_bytes else b" "
        )
        if self._to_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [self._known.get(word) or self._learn(word) for word in word_bytes],
            pa.binary(),
        )

    def _learn(self, word: bytes) -> bytes:
        """Encode an uncached word. Plain words split cheaply, so cache their pre-tokens, not every case or punctuation variant."""
        text = word.decode(errors="replace")
        if _is_one_piece(word):
            return self._remember(word, self._merge(text))
        if self._plain.issuperset(text):
            # Double spaces occur only between adjacent punctuation marks, which belong to the same pre-token.
            return b"".join(
                map(
                    self._piece_ids,
                    text.translate(self._spaced).replace("  ", "").split(),
                )
            )
        return self._remember(word, self._encode_one(word))

    def _encode_one(self, text: bytes) -> bytes:
        ids = []
        for position, part in enumerate(
            self._around_special.split(text.decode(errors="replace"))
        ):
            if position % 2:
                ids.append(pack_ids([self._special[part]]))
            else:
                ids += map(self._piece_ids, self._pieces(part))
        return b"".join(ids)

    def _piece_ids(self, pre_token: str) -> bytes:
        """Encode a pre-token via the cache. Words use bytes keys and pre-tokens str keys, but text that is both shares one entry."""
        key = (
            utf8_bytes if _is_one_piece(utf8_bytes := pre_token.encode()) else pre_token
        )
        return self._known.get(key) or self._remember(key, self._merge(pre_token))

    def _merge(self, pre_token: str) -> bytes:
        """Apply BPE to a pre-token and return its serialized ids. Out-of-vocabulary characters are dropped."""
        symbols = [
            *map(self._ids.get, pre_token[:-1]),
            self._ids.get(pre_token[-1] + self._word_end),
        ]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        return pack_ids(merge_symbols(symbols, self._ranks, self._results))

    def _remember(self, key: bytes | str, ids: bytes) -> bytes:
        if len(self._known) >= CACHED_WORDS:
            self._known.clear()
        if len(key) <= _MAX_CACHED_WORD_BYTES:
            self._known[key] = ids
        return ids

    def _spelling(self, char: str) -> str:
        """Return the symbols for a letter that continues a word or punctuation that splits one, else an empty string.

        Excludes the apostrophe, which starts contractions, and any character that starts a special token.
        """
        pre_tokens, symbols = self._pieces(f"a{char}a"), ""
        if char.isalpha() and len(pre_tokens) == 1:
            symbols = pre_tokens[0][1:-1]
        elif char in punctuation and self._pieces(f"a{char}.a") == [
            "a",
            f"{char}.",
            "a",
        ]:
            symbols = char
        in_vocab = all(
            symbol in self._ids and symbol + self._word_end in self._ids
            for symbol in symbols
        )
        return (
            symbols
            if in_vocab
            and not any(token.startswith(char) for token in ("'", *self._special))
            else ""
        )

    def _pieces(self, text: str) -> list[str]:
        if (normalizer := self._library.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_one_piece(word: bytes) -> bool:
    return word.isalpha() and word.islower()


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if not config["pre_tokenizer"]:
        unsupported.append("no pre-tokenizer")
    if unsupported:
        raise ValueError(
            f"The tokenizer is not supported, because it uses {', '.join(unsupported)}."
        )


# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + position): byte
    for position, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _decode_byte_level_token(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )
