"""Tests for vectorised word splitting and hashing against a pure Python reference."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.batches import slice_by_bytes
from orderloom.llm.words import Words
from tests.llm.support import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é\u00a0", max_size=80) | st.text("ab", max_size=70),
    min_size=1,
)


@given(TEXTS)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@given(TEXTS)
def test_slices_cover_every_row_exactly_once(texts):
    slices = slice_by_bytes(pa.array(texts, pa.string()), limit=200)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts
    assert all(row_slice.stop - row_slice.start <= 4 for row_slice in slices)
