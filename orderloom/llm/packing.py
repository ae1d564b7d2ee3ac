"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each task keeps a fixed number of windows (bins) open and places each document in the best-fitting one.
If none fits and the open window limit is reached, the fullest is emitted. Windows still open at the end
of a task are shuffled and merged, so only these leftovers cross the network, never the full corpus.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched, count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import map_batches, slice_by_bytes
from orderloom.llm.bpe import ID_BYTES, pack_ids
from orderloom.llm.bulk_bpe import BULK_BYTES, BulkCodec
from orderloom.llm.tokenizer_file import TokenizerFile
from orderloom.workspace import materialize_to_parquet

# Target number of windows per task in the final merge. Each task leaves at most one window underfilled.
WINDOWS_PER_MERGE = 512

_WINDOWS_PER_BATCH = 128

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_WINDOW_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("token_ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
        ("padding", pa.int64()),
    ]
)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    length: int = 4096,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    Returns one row per sequence: ``sequence_id``, ``token_ids``, ``pieces`` and ``padding``. Each document ends
    with ``eos_token_id``. A piece maps ``length`` tokens, from position ``start`` in a document of ``doc_tokens``
    tokens, to ``offset`` in the sequence. A document is split only if it is longer than a sequence, or to fill a
    window that would otherwise be emitted with more than ``max_padding`` unused positions.

    Every row is a separate document, even with a null or duplicate id. A null or empty text encodes to just
    ``eos_token_id``. Empty input produces no sequences, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    if open_windows < 1 or not 0 <= max_padding < length:
        raise ValueError(
            "open_windows must be positive, and max_padding must be from 0 to below length."
        )
    file = TokenizerFile.read(docs.sparkSession, tokenizer_path)

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        packer = Packer(length, open_windows, max_padding)
        return _windows_to_columns(
            packer.pack(
                _tokenize_documents(batches, file, eos_token_id), merge_rest=False
            ),
            phase=0,
        )

    def merge_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        packer = Packer(length, open_windows, max_padding)
        return _windows_to_columns(
            packer.pack(_iter_stored_pieces(batches), merge_rest=True), phase=1
        )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    windows = materialize_to_parquet(
        map_batches(texts, pack_documents, _WINDOW_SCHEMA), "packed-windows"
    )
    is_underfilled = F.col("padding") > max_padding
    leftovers = windows.filter(is_underfilled)
    num_partitions = max(1, math.ceil(leftovers.count() / WINDOWS_PER_MERGE))
    # Sort so that packing is deterministic across task retries.
    leftovers = leftovers.repartition(
        num_partitions, "sequence_id"
    ).sortWithinPartitions("sequence_id")
    return windows.filter(~is_underfilled).union(
        map_batches(leftovers, merge_leftovers, _WINDOW_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    pieces_with_ids = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "token_ids",
            F.substring(
                "token_ids",
                (piece.offset * ID_BYTES + 1).cast("int"),
                (piece.length * ID_BYTES).cast("int"),
            ),
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces_with_ids))


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into a copy of the first ``length`` token ids and a view of the remainder."""
        ids = memoryview(self.ids)
        num_bytes = length * ID_BYTES
        return self._replace(ids=bytes(ids[:num_bytes])), self._replace(
            start=self.start + length, ids=ids[num_bytes:]
        )


@dataclass
class PackingWindow:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of a piece as fits, and return the remainder."""
        head, remainder = piece.cut(min(piece.length, self.room))
        self.pieces.append(head)
        self.room -= head.length
        return remainder


_CAPACITY_KEY = attrgetter("room")


class Packer:
    """Best-fit bin packer that keeps at most ``open_windows`` windows in memory, sorted fullest first."""

    def __init__(self, length: int, open_windows: int, max_padding: int) -> None:
        self.length = length
        self.open_windows = open_windows
        self.max_padding = max_padding
        self.open: list[PackingWindow] = []

    def pack(
        self, pieces: Iterable[Piece], merge_rest: bool
    ) -> Iterator[PackingWindow]:
        """Yield windows as they fill, then flush the open ones, compacting them first if ``merge_rest`` is true."""
        for piece in pieces:
            yield from self._place(piece, self.open_windows)
        while (
            merge_rest and len(self.open) > 1 and self.open[-2].room > self.max_padding
        ):
            emptiest = self.open.pop()
            window_limit = len(self.open)
            for piece in sorted(
                emptiest.pieces, key=attrgetter("length"), reverse=True
            ):
                yield from self._place(piece, window_limit)
        yield from self.open

    def _place(self, piece: Piece, limit: int) -> Iterator[PackingWindow]:
        while piece.length:
            best_fit_idx = bisect_left(self.open, piece.length, key=_CAPACITY_KEY)
            if best_fit_idx < len(self.open):
                window = self.open.pop(best_fit_idx)
            elif piece.length >= self.length or len(self.open) < limit:
                window = PackingWindow(self.length)
            else:
                window = self.open.pop(0)
                if window.room <= self.max_padding:
                    yield window
                    continue
            piece = window.take(piece)
            if window.room:
                insort(self.open, window, key=_CAPACITY_KEY)
            else:
                yield window


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], file: TokenizerFile, eos_token_id: int
) -> Iterator[Piece]:
    eos_bytes = pack_ids([eos_token_id])
    for batch in batches:
        doc_ids, texts = batch.columns
        for row_slice in slice_by_bytes(texts, BULK_BYTES):
            encoded = BulkCodec.load(file).encode(texts[row_slice])
            for doc_id, ids in zip(doc_ids[row_slice].to_pylist(), encoded.to_pylist()):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)


def _iter_stored_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        for token_ids, pieces in zip(batch["token_ids"], batch["pieces"]):
            ids = token_ids.as_py()
            for piece in pieces.as_py():
                start_byte = piece["offset"] * ID_BYTES
                end_byte = (piece["offset"] + piece["length"]) * ID_BYTES
                yield Piece(
                    piece["doc_id"],
                    piece["start"],
                    piece["doc_tokens"],
                    ids[start_byte:end_byte],
                )


def _windows_to_columns(windows: Iterable[PackingWindow], phase: int) -> Iterator[list]:
    """Convert windows to columnar batches, with sequence ids from a range unique to this partition and phase."""
    sequence_ids = count((2 * TaskContext.get().partitionId() + phase) << 32)
    for batch in batched(windows, _WINDOWS_PER_BATCH):
        yield [
            list(islice(sequence_ids, len(batch))),
            [b"".join(piece.ids for piece in window.pieces) for window in batch],
            [_build_piece_layout(window.pieces) for window in batch],
            [window.room for window in batch],
        ]


def _build_piece_layout(pieces: list[Piece]) -> list[tuple]:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
