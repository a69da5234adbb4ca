"""Tokenize documents and split long token sequences into pieces."""

import os
import re
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dawnchorus.llm.corpus import use_small_batches
from dawnchorus.llm.words import (
    offsets_from_counts,
    iter_text_chunks,
    indices_within_groups,
    split_words,
)

# Maximum words in each worker's token id cache. Uncached words are re-encoded whenever they occur.
REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " One two,  three\n\nfour\t5 6\r\n(seven)\x0b's\x0cend. "
_TOKEN_IDS_ARROW_TYPE = pa.list_(pa.uint32())
# A plain word consists of ASCII and Latin-1 letters with an optional trailing punctuation mark.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = ".,;:!?"
_LETTERS = "".join(re.findall(_LETTER, bytes(range(256)).decode("latin-1")))
_PLAIN_WORD_PATTERN = f"^{_LETTER}+[{_MARKS}]?$"
_PLAIN_PROBES = [
    _LETTERS * 3,
    _LETTERS[::-1],
    *(a + b for a in _LETTERS for b in a + _MARKS),
]


class _PlainWordEncoder:
    """Fast path that passes plain words directly to the tokenizer's model.

    Normalisation and pre-tokenization take three times as long as the model itself. For plain
    words they reduce to a per-character translation table, which is built from the tokenizer once.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        self._tokenize = tokenizer.model.tokenize
        self._spelling = str.maketrans(
            {c: preprocess(c) for c in _LETTERS} | dict.fromkeys(_MARKS)
        )
        self._endings = {mark: self._ids(preprocess(mark)) for mark in _MARKS}

    def _ids(self, preprocessed: str) -> list[int]:
        return [token.id for token in self._tokenize(preprocessed)]

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each plain word."""
        translation_table = self._spelling
        get_suffix_ids = self._endings.get
        ids = (
            self._ids(word.translate(translation_table)) + get_suffix_ids(word[-1], [])
            for word in words
        )
        return pa.array(ids, _TOKEN_IDS_ARROW_TYPE)


class Encoder:
    """Tokenizer wrapper that encodes each distinct word once if whitespace is only a separator.

    Other tokenizers, such as byte-level ones, fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_ARROW_TYPE)
        per_word_ids = self._encode_words(_PROBE_TEXT.split()).flatten().to_pylist()
        self._splits_at_spaces = per_word_ids == self._encode_text(_PROBE_TEXT)
        self._plain_words = self._shortcut() if self._splits_at_spaces else None

    def _shortcut(self) -> _PlainWordEncoder | None:
        """Return the fast path if the probes pass and no added token can occur in a plain word."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not self._tokenizer.pre_tokenizer or not all(
            t.strip(_LETTERS + _MARKS) for t in added_tokens
        ):
            return None
        fast_encoder = _PlainWordEncoder(self._tokenizer)
        matches_tokenizer = fast_encoder.encode(_PLAIN_PROBES).equals(
            self._encode_words(_PLAIN_PROBES)
        )
        return fast_encoder if matches_tokenizer else None

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for batch in batched(words, _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            offsets_from_counts(np.concatenate(counts)), np.concatenate(ids)
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        texts = words.to_numpy(zero_copy_only=False)
        if not self._plain_words:
            return self._encode_words(texts.tolist())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._plain_words.encode(texts[is_plain].tolist())
        ids = pa.concat_arrays(
            [plain_ids, self._encode_words(texts[~is_plain].tolist())]
        )
        positions = np.where(
            is_plain, is_plain.cumsum(), len(plain_ids) + np.cumsum(~is_plain)
        )
        return ids.take(positions - 1)

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, using the cache where possible."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_new(uncached_words)])
        if len(ids) <= REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._splits_at_spaces:
            ids = pa.array(
                (self._encode_text(text.as_py() or "") for text in texts),
                _TOKEN_IDS_ARROW_TYPE,
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = split_words(texts)
        ids = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, limit: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // limit)
    rows = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = indices_within_groups(piece_counts)
    piece_lengths = np.minimum(lengths[rows] - piece_indices * limit, limit)
    piece_bytes = (
        ids[start:stop].tobytes()
        for start, stop in pairwise(offsets_from_counts(piece_lengths))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * limit,
            "length": piece_lengths,
            "ids": pa.array(piece_bytes, pa.binary()),
        }
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, limit: int
) -> DataFrame:
    """Tokenize rows into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded in full and terminated with ``end_id``; a null or empty text yields
    only ``end_id``. Only documents longer than ``limit`` tokens are split, into pieces of that
    length plus a remainder. ``ids`` stores the tokens as little-endian unsigned 32-bit integers.
    Rows with a null or duplicate ``doc_id`` are processed like any other. The tokenizer file only
    needs to exist on the driver.
    """
    use_small_batches(docs.sparkSession)
    definition = Path(tokenizer_path).read_text("utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for chunk in iter_text_chunks(batches):
            ids, offsets = broadcast_state.value["encoder"].encode(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _split_into_pieces(
                chunk["doc_id"],
                terminated_ids,
                np.diff(offsets).astype(np.int64) + 1,
                limit,
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(encode_partition, schema)
