"""The words of many texts as flat arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
# Every row counts for at least this much, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64
# An odd multiplier for polynomial hashes modulo 2^64, and its inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of about ``CHUNK_BYTES`` of ``text``. No text is ever cut."""
    held, room = [], CHUNK_BYTES
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        bounds, start = offsets_from_counts(sizes), 0
        while start < len(batch):
            stop = min(len(batch), np.searchsorted(bounds, bounds[start] + room))
            held.append(batch.slice(start, stop - start))
            room -= bounds[stop] - bounds[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], CHUNK_BYTES
    if held:
        yield pa.concat_batches(held)
    # The worker outlives its task, and would otherwise hold on to the memory.
    pa.default_memory_pool().release_unused()


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive groups of the given sizes."""
    bounds = offsets_from_counts(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Two rows of independent 64-bit hashes, with a column per string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(map(xxhash.xxh3_128_digest, raw))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def range_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """The Rabin-Karp hash of each ``values[start:stop]``, in constant time from prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(), out=sums[1:]
    )
    unshift = np.full(len(values), _HASH_BASE_INVERSE, np.uint64).cumprod()
    return ((sums[stops] - sums[starts]) * unshift[starts]).view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of all texts one after another, as ``codes`` into the distinct ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Where each text's words begin, and where the last one's end."""
        return offsets_from_counts(self.counts)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``length`` words within one text."""
        counts = np.maximum(self.counts - length + 1, 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        return rows, self.bounds[rows] + indices_within_groups(counts)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the hash of every window; a shorter text with words is one shingle."""
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        starts = self.bounds[rows] + indices_within_groups(counts)
        stops = starts + np.minimum(self.counts, length)[rows]
        return rows, range_hashes(
            string_hashes(self.vocabulary)[0][self.codes], starts, stops
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Cut texts at ASCII white space. Null and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    coded = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), counts)
