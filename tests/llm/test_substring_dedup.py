"""Tests for substring deduplication against a brute-force n-gram index."""

import random

import pytest

from dawnchorus.llm.substring_dedup import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus,
    generate_words,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def brute_force(rows: list[tuple], window: int) -> list[dict]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        words = words_of(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram, expected = {}, []
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text in rows:
        removed_positions = {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
            for offset in range(window)
        }
        words = words_of(text)
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed_positions),
                "kept": retained_words,
            }
        )
    return expected


@pytest.mark.parametrize("window", [1, 4, 13])
def test_removed_words_match_brute_force(spark, many_chunks, window):
    rng = random.Random(window)
    passages = [generate_words(rng, length) for length in (12, 13, 14, 60)]
    texts = [
        " ".join(
            generate_words(rng, 20, 3)
            + rng.choice(passages)
            + generate_words(rng, rng.randrange(20))
        )
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += [rows[0], rows[0], (rows[1][0], texts[2]), (None, texts[3]), (None, None)]
    deduped_rows = rows_of(remove_repeated_spans(create_corpus(spark, rows), window))
    actual = [row | {"kept": words_of(row["text"])} for row in deduped_rows]
    assert_same_rows(actual, brute_force(rows, window))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c . d e f"),
        (2, " x\n\na b c d e f\ty  z a b c"),
        (3, None),
        (4, "q q q q q"),
    ]
    deduped_df = remove_repeated_spans(create_corpus(spark, rows), window=3)
    spans = [{"start": 1, "stop": 7}, {"start": 9, "stop": 12}]
    expected = [
        {"doc_id": doc_id, "text": text, "removed_spans": []} for doc_id, text in rows
    ]
    expected[1] |= {"text": " x\n\ny  z ", "removed_spans": spans}
    assert_same_rows(deduped_df, expected)
    assert_conflicting_columns_preserved(deduped_df)
