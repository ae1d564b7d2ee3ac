"""Tests for sequence packing: every token is packed exactly once, with bounded padding and memory."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import packing
from orderloom.llm.bpe import pack_ids
from orderloom.llm.packing import Packer, Piece
from tests.llm.support import (
    make_documents_df,
    encode_with_reference,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
)

TOKENIZER, END = "word_bpe_49k.json", 2


def pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, pack_ids(range(length)))
        for doc_id, length in enumerate(lengths)
    ]


def test_packer_uses_best_fit_and_emits_fullest_window_first():
    windows = Packer(10, open_windows=2, max_padding=9).pack(
        pieces(6, 7, 2, 8), merge_rest=False
    )
    assert [[piece.doc_id for piece in window.pieces] for window in windows] == [
        [1, 2],
        [3],
        [0],
    ]


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 8))
def test_packer_is_lossless_with_bounded_memory_and_padding(
    lengths, open_windows, max_padding
):
    packer = Packer(32, open_windows, max_padding)
    pieces_by_doc = defaultdict(list)
    num_underfilled = 0
    for window in packer.pack(pieces(*lengths), merge_rest=True):
        assert len(packer.open) <= open_windows
        assert sum(piece.length for piece in window.pieces) == 32 - window.room <= 32
        num_underfilled += window.room > max_padding
        for piece in window.pieces:
            pieces_by_doc[piece.doc_id].append(piece)
    assert num_underfilled <= 1
    restored = {
        doc_id: b"".join(piece.ids for piece in sorted(doc_pieces))
        for doc_id, doc_pieces in pieces_by_doc.items()
    }
    assert restored == {piece.doc_id: piece.ids for piece in pieces(*lengths)}


def test_documents_can_be_restored_from_several_merge_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOWS_PER_MERGE", 8)
    rows = [(doc_id, generate_text(doc_id, 7 * doc_id % 150)) for doc_id in range(300)]
    sequences_df = packing.pack(
        make_documents_df(spark, rows, 5),
        TOKENIZER,
        END,
        length=256,
        open_windows=8,
        max_padding=2,
    )
    piece_rows = packing.explode_pieces(sequences_df).collect()

    restored = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(piece_rows, key=lambda piece: piece.start):
        assert piece.start * 4 == len(restored[piece.doc_id])
        restored[piece.doc_id] += piece.token_ids
    assert restored == {
        doc_id: pack_ids([*encode_with_reference(TOKENIZER, text), END])
        for doc_id, text in rows
    }
    for piece in sorted(piece_rows, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens * 4) == (
            sequence_lengths[piece.sequence_id],
            len(restored[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) == 256 and sequence_lengths.total() > 0.98 * 256 * len(sequence_lengths)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["sequence_id", "pieces", "padding", "token_ids"],
    )
    piece_rows = packing.explode_pieces(packing.pack(docs_df, TOKENIZER, END)).collect()
    packed = Counter(
        (piece.doc_id, position, int(token))
        for piece in piece_rows
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4"), piece.start
        )
    )
    assert packed == Counter(
        (doc_id, position, token)
        for doc_id, text in make_edge_case_documents()
        for position, token in enumerate([*encode_with_reference(TOKENIZER, text), END])
    )


def test_handles_empty_input(spark):
    assert packing.pack(make_documents_df(spark, []), TOKENIZER, END).collect() == []
