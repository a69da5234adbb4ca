"""Tests comparing encoding with the reference tokenizer and bin packing with exhaustive search."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from dawnchorus.llm import queries, tokens
from dawnchorus.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    bin_count_lower_bound,
)
from dawnchorus.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus, query_duckdb
from tests.support import assert_same_rows, rows_of

TEXT_FRAGMENTS = [*" \t\n\x0b\x0c\r\x1c\x85\xa0aZ'sΣİé́😀7.-\0", "<|endoftext|>", "'ll"]


@cache
def tokenizer(name: str = queries.TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokens.resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> tokens.Encoder:
    return tokens.Encoder(tokenizer(name).to_str())


def split_into_pieces(doc_id: int | None, text: str | None, limit: int) -> list[dict]:
    ids = np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    return [
        {
            "doc_id": doc_id,
            "piece": n,
            "start": start,
            "ids": ids[start : start + limit].tobytes(),
        }
        for n, start in enumerate(range(0, len(ids), limit))
    ]


def group_and_validate_sequences(
    packed_rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert offsets == [piece["offset"] for piece in pieces] and end <= capacity
    return sequences


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        expected = tokenizer(name).encode(text or "", add_special_tokens=False).ids
        assert ids[start:stop].tolist() == expected


@pytest.mark.parametrize("change", [None, "added token", "split at capitals"])
def test_plain_word_fast_path_is_used_only_for_compatible_tokenizers(change):
    custom_tokenizer = Tokenizer.from_str(tokenizer().to_str())
    if change == "added token":
        custom_tokenizer.add_tokens(["st"])
    elif change:
        custom_tokenizer.normalizer, custom_tokenizer.pre_tokenizer = None, Split(
            Regex(r"\S[^\sA-Z]*"), "removed", True
        )
    rng = random.Random(0)
    alphabet = "abeEsStTéÉßÿÀñ" * 4 + ".,;:!?'×İΣ1\u0301\xa0"
    text = " ".join(
        "".join(rng.choices(alphabet, k=rng.randrange(1, 9))) for _ in range(20_000)
    )
    custom_encoder = tokens.Encoder(custom_tokenizer.to_str())
    assert (
        custom_encoder.encode(pa.array([text]))[0].tolist()
        == custom_tokenizer.encode(text).ids
    )
    assert bool(custom_encoder._plain_words) == (change is None)


def test_encodes_correctly_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    small_cache_encoder = tokens.Encoder(tokenizer().to_str())
    for text in ("lark wren", "wren tit jay lark", "jay owl"):
        assert (
            small_cache_encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer().encode(text).ids
        )


def compute_min_sequence_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve_subset(remaining: frozenset) -> tuple[int, int]:
        """Return the lexicographically smallest (closed bin count, open bin load) for the subset."""
        candidates = []
        for item in remaining:
            closed_bins, load = solve_subset(remaining - {item})
            load += lengths[item]
            candidates.append(
                (closed_bins, load)
                if load <= capacity
                else (closed_bins + 1, lengths[item])
            )
        return min(candidates, default=(0, 0))

    return solve_subset(frozenset(range(len(lengths))))[0] + 1


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, improved_count = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([12, 31, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        lengths = [rng.randint(low, high) for _ in range(9)]
        bins, lower_bound = solve_bin_packing(lengths, capacity)
        assert sorted(length for bin_items in bins for length in bin_items) == sorted(
            lengths
        )
        assert max(map(sum, bins)) <= capacity
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= lower_bound
            == len(bins)
            == compute_min_sequence_count(lengths, capacity)
        )
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count >= 10


@pytest.mark.parametrize("steps", [0, 1, 50, 2_000, 50_000])
def test_packs_all_items_when_search_budget_is_exhausted(steps):
    lengths = np.random.default_rng(1).integers(500, 700, 400).tolist()
    bins, lower_bound = solve_bin_packing(lengths, 4096, steps)
    assert lower_bound == bin_count_lower_bound(lengths, 4096) and (
        steps > 50 or lower_bound < len(bins)
    )
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 4096 and len(bins) <= len(
        best_fit_decreasing(lengths, 4096)
    )


def test_packing_and_assembly_preserve_tokens_of_edge_case_rows(spark, many_chunks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "a " * 63),
        (8, "a " * 64),
    ]
    rows += [(9, "again and again")] * 300 + [(10 + n, "b " * n) for n in range(90)]
    tokenizer_path = tokens.resolve_tokenizer_path(queries.TOKENIZER)
    packed_df = pack_documents(
        create_corpus(spark, rows),
        tokenizer_path,
        end_id=1,
        capacity=64,
        batch_pieces=99,
    )
    packed_rows = rows_of(packed_df)
    assert_same_rows(
        packed_rows, [piece for row in rows for piece in split_into_pieces(*row, 64)]
    )
    expected = [
        {"sequence_id": sequence_id, "ids": b"".join(piece["ids"] for piece in pieces)}
        for sequence_id, pieces in group_and_validate_sequences(packed_rows, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_report_packs_all_pieces_into_minimum_number_of_sequences(spark, sample):
    packed_rows = rows_of(queries.packed_sequences(spark, sample))
    docs = query_duckdb(sample, "SELECT doc_id, text FROM documents")
    expected = [piece for doc in docs for piece in split_into_pieces(**doc, limit=4096)]
    for piece in expected:
        piece |= {
            "length": len(piece["ids"]) // 4,
            "ids_crc32": zlib.crc32(piece.pop("ids")),
        }
    assert_same_rows(packed_rows, expected)
    lengths = [piece["length"] for piece in expected]
    assert len(
        group_and_validate_sequences(packed_rows, 4096)
    ) == bin_count_lower_bound(lengths, 4096)
    assert {(p["batch_bound"], p["optimal"]) for p in packed_rows} == {
        (bin_count_lower_bound(lengths, 4096), True)
    }


def test_merges_partially_filled_sequences_across_batches(spark):
    docs_df = create_corpus(spark, enumerate([""] * 60))
    tokenizer_path = tokens.resolve_tokenizer_path(queries.TOKENIZER)
    packed_rows = rows_of(
        pack_documents(docs_df, tokenizer_path, end_id=1, capacity=64, batch_pieces=10)
    )
    assert (
        len({piece["batch"] for piece in packed_rows}) == 6
        and len(group_and_validate_sequences(packed_rows, 64)) == 1
    )
