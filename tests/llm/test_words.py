"""Splitting, chunking and hashing inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dawnchorus.llm import words
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé", max_size=30), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_exactly_where_the_words_are(texts, length):
    rows, hashes = words.split_words(pa.array(texts, pa.string())).shingles(length)
    expected = [
        (row, tuple(own[start : start + length]))
        for row, own in enumerate(map(words_of, texts))
        for start in range(max(len(own) - length + 1, bool(own)))
    ]
    assert list(rows) == [row for row, _ in expected]
    shingles = [shingle for _, shingle in expected]
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def test_chunks_keep_every_text_whole_and_in_order(many_chunks):
    texts = [
        "x" * size if size else None
        for size in np.random.default_rng(0).integers(0, 900, 99)
    ]
    texts[40] = "long" * 5_000
    batches = pa.table({"text": texts}).to_batches(max_chunksize=7)
    chunks = [chunk["text"].to_pylist() for chunk in words.iter_text_chunks(batches)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len(text or "") for text in chunk[:-1]) < words.CHUNK_BYTES
        for chunk in chunks
    )
