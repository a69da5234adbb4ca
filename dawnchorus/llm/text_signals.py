"""Text signals for the quality classifier: labelling function metrics and hashed features."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dawnchorus.llm.words import range_hashes, run_bounds, split_words, string_hashes

FEATURE_BITS = 18
# Punctuation found around words in prose, the remaining ASCII symbols, and sentence terminators.
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—…‘’“”«»¿¡"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_SENTENCE_ENDS = '.!?。！？"”»'
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# A blob is a word longer than _LONGEST_WORD that is either ASCII (like encoded data) or has few
# distinct characters. Scripts written without spaces meet neither condition. A blob counts as one
# word per _BLOB_BYTES_PER_WORD bytes.
_LONGEST_WORD = 60
_FEW_CHARACTERS = 8
_BLOB_BYTES_PER_WORD = 32
_NO_VOWELS_PATTERN = "^(?i)[b-df-hj-np-tv-xz]{3,}$"


def _values(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def _seen_before(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each item occurs earlier in the same text."""
    keys = hashes + rows * _HASH_MULTIPLIER
    order = np.argsort(keys)
    seen = np.ones(len(keys), bool)
    seen[np.minimum.reduceat(order, run_bounds(keys[order])[:-1])] = False
    return seen


def _detect_blobs(words: pa.Array, lengths: np.ndarray) -> np.ndarray:
    is_blob = np.zeros(len(words), bool)
    long_indices = np.flatnonzero(lengths > _LONGEST_WORD)
    long_words = words.take(long_indices).to_pylist()
    is_blob[long_indices] = [
        word.isascii() or len(set(word)) <= _FEW_CHARACTERS for word in long_words
    ]
    return is_blob


class TextSignals:
    """Word- and line-level signals for a chunk of texts. Each distinct word is analysed once.

    ``sizes`` holds each word's weight in the word count, and ``word_counts`` sums it per text.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._words = split_words(texts)
        self._rows, vocabulary = self._words.rows, self._words.vocabulary
        self._cores = pc.utf8_trim(vocabulary, _PROSE_PUNCTUATION + _SYMBOLS)
        self._lengths = _values(pc.utf8_length(vocabulary))
        self._core_lengths = _values(pc.utf8_length(self._cores))
        self._hashes = string_hashes(pc.utf8_lower(self._cores))[0][self._words.codes]
        self._blobs = _detect_blobs(vocabulary, self._lengths)
        blob_sizes = _values(pc.binary_length(vocabulary)) // _BLOB_BYTES_PER_WORD
        self.sizes = np.where(self._blobs, blob_sizes, 1)[self._words.codes]
        self.word_counts = self._sums(self._rows, self.sizes).astype(np.int64)

    def _trimmed(self, trim_fn, chars: str) -> np.ndarray:
        return self._lengths - _values(
            pc.utf8_length(trim_fn(self._words.vocabulary, chars))
        )

    @cached_property
    def _traits(self) -> dict[str, np.ndarray]:
        """Boolean flags for each distinct word. Blobs have only the ``blobs`` flag set."""
        is_alpha = _values(pc.utf8_is_alpha(self._cores))
        punctuation_counts = self._lengths - self._core_lengths
        is_all_caps = _values(pc.utf8_is_upper(self._cores)) & (self._core_lengths > 1)
        has_no_vowels = (
            _values(pc.match_substring_regex(self._cores, _NO_VOWELS_PATTERN))
            & ~is_all_caps
        )
        flags = {
            "plain": is_alpha
            & ~is_all_caps
            & ~has_no_vowels
            & (punctuation_counts == 0),
            "capitals": is_all_caps,
            "titled": _values(pc.utf8_is_title(self._cores)),
            "digits": _values(pc.utf8_is_digit(self._cores)),
            "bare_marks": self._core_lengths == 0,
            "piled_marks": punctuation_counts > 1,
            "symbols": self._trimmed(pc.utf8_trim, _SYMBOLS) > 0,
            "exclaimed": self._trimmed(pc.utf8_rtrim, "!") > 0,
            "sentence_ends": self._trimmed(pc.utf8_rtrim, _SENTENCE_ENDS) > 0,
            "unspeakable": has_no_vowels,
        }
        return {name: flag & ~self._blobs for name, flag in flags.items()} | {
            "blobs": self._blobs
        }

    @cached_property
    def _repeats(self) -> dict[str, np.ndarray]:
        """Flags for whether each word, or the trigram it starts, occurs earlier in its text."""
        rows, starts = self._words.windows(3)
        repeated_trigrams = np.zeros(len(self._rows), bool)
        repeated_trigrams[starts] = _seen_before(
            rows, range_hashes(self._hashes, starts, starts + 3)
        )
        repeated_words = _seen_before(self._rows, self._hashes.view(np.int64))
        return {"repeated_words": repeated_words, "repeated_triples": repeated_trigrams}

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's text index, byte length, and whether it occurs earlier in that text."""
        lines_by_text = pc.split_pattern(self._texts, "\n")
        rows = _values(pc.list_parent_indices(lines_by_text))
        lines = lines_by_text.flatten()
        codes = _values(lines.dictionary_encode().indices)
        return rows, _values(pc.binary_length(lines)), _seen_before(rows, codes)

    def _sums(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, minlength=len(self._texts))

    def measures(self) -> dict[str, np.ndarray]:
        """Return each text's fraction of words with each flag, and of bytes in duplicate lines."""
        word_flags = {
            name: flag[self._words.codes] for name, flag in self._traits.items()
        }
        fractions = {
            name: self._sums(self._rows, values * self.sizes)
            / np.maximum(self.word_counts, 1)
            for name, values in (word_flags | self._repeats).items()
        }
        rows, lengths, is_duplicate = self._lines
        line_bytes = np.maximum(self._sums(rows, lengths), 1)
        return fractions | {
            "repeated_lines": self._sums(rows, lengths * is_duplicate) / line_bytes
        }

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and a column of hashed feature indices.

        The four features are the word, its shape, its shape combined with the previous word's
        shape, and its shape combined with its repetition flags.
        """
        shapes = sum(
            flag * (1 << bit) for bit, flag in enumerate(self._traits.values())
        )
        shapes = shapes[self._words.codes]
        previous_shapes = np.where(
            np.diff(self._rows, prepend=-1) > 0, -1, np.roll(shapes, 1)
        )
        repeat_flags = (
            self._repeats["repeated_words"] + 2 * self._repeats["repeated_triples"]
        )
        word_hashes = self._hashes.view(np.int64)
        feature_groups = [
            word_hashes,
            shapes,
            previous_shapes << 16 | shapes,
            shapes << 2 | repeat_flags,
        ]
        feature_hashes = (
            (values * len(feature_groups) + i + 1) * _HASH_MULTIPLIER
            for i, values in enumerate(feature_groups)
        )
        feature_indices = [
            hashes.view(np.uint64) >> 64 - FEATURE_BITS for hashes in feature_hashes
        ]
        return self._rows, np.array(feature_indices, np.int32)
