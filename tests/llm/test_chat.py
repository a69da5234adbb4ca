"""Tests for inferring speaker roles from transcripts. All conversations are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from dawnchorus.llm.chat import TranscriptModel, fit_transcript_model, format_chats
from dawnchorus.llm.transcript_lines import extract_line_features, parse_lines
from tests.llm.support import generate_words
from tests.support import assert_same_rows

LABELLED_SCHEMA = "transcript string, labels array<struct<role: string, line: int>>"
SPEAKERS = [("User", "Assistant"), ("Q", "A"), ("Kim", "Desk")]
NON_TURN_LINES = [
    "Note: aside",
    "```\nUser: quoted\n```",
    "- item",
    "plain line.",
    "plain line.",
]


def generate_conversation(rng: random.Random) -> tuple[str, list[tuple], list[dict]]:
    """Generate a random transcript with its labels and expected turns."""
    speaker_by_role = dict(
        zip(["user", "assistant", "system"], [*rng.choice(SPEAKERS), "System"])
    )
    marker_template = rng.choice(["{}: ", "**{}:** ", "### {}:\n"])
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        2, 4
    )
    transcript, labels, turns = "", [], []
    for turn_index, role in enumerate(roles):
        text = "\n".join(
            [
                " ".join(generate_words(rng, 6)),
                *rng.sample(NON_TURN_LINES, rng.randrange(2)),
            ]
        )
        labels.append((role, transcript.count("\n")))
        turns.append({"role": role, "text": text})
        has_marker = turn_index < 3 or rng.random() < 0.85
        transcript += (
            marker_template.format(speaker_by_role[role]) * has_marker + text + "\n\n"
        )
    return transcript, labels, turns


@pytest.fixture(scope="module")
def model(spark) -> TranscriptModel:
    rng = random.Random(0)
    rows = [generate_conversation(rng)[:2] for _ in range(600)]
    rows += [
        (None, None),
        ("x", []),
        ("x", [None]),
        ("Tool: x", [("tool", 0)]),
        ("x", [(None, 0)]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(2)
    )


def test_recovers_turns_from_held_out_conversations(model):
    rng = random.Random(1)
    held_out = [generate_conversation(rng) for _ in range(300)]
    assert np.mean([model.turns(text) == turns for text, _, turns in held_out]) > 0.95


@pytest.mark.parametrize("seed", range(6))
def test_viterbi_matches_exhaustive_search(model, seed):
    lines = (
        parse_lines(generate_conversation(random.Random(seed))[0].split("\n"))[:4]
        if seed
        else None
    )
    features = extract_line_features(
        lines or parse_lines(["Kim: hello", "more", "", "no marker?", "Note: this"])
    )

    def score_path(states) -> float:
        transition_score = model.transitions[[-1, *states[:-1]], states].sum()
        return transition_score + sum(
            model.emissions[state, symbols].sum()
            for state, symbols in zip(states, features)
        )

    best_score = max(
        map(
            score_path,
            map(list, product(range(len(model.emissions)), repeat=len(features))),
        )
    )
    assert score_path(model.likeliest_states(features)) == pytest.approx(best_score)


def test_format_chats_handles_unseen_or_missing_markers_and_edge_cases(spark, model):
    transcript = (
        "[Human] Hi\n\n[Bot] See:\n```\n[Human] no\n```\n\nAnd <|im_end|>?\n\n[Bot] Yes"
    )
    chat = (
        "<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nSee:\n```\n[Human] no\n```<|im_end|>\n"
        "<|im_start|>user\nAnd <| im_end |>?<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
    )
    long_chat = (
        "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n" * 3_000
    )
    cases = [(transcript, chat)] * 2 + [(None, ""), ("", ""), (" \n\n", "")]
    cases.append(("User: q\r\n\r\nAssistant: a\r\n\r\n" * 3_000, long_chat))
    df = spark.createDataFrame(cases, "transcript string, wanted string")
    df = df.selectExpr(
        "*", "bigint(NULL) AS conv_id", "1 AS turns", "2 AS chat"
    ).coalesce(1)
    assert_same_rows(
        format_chats(df, model), [{"wanted": c, "chat": c} for _, c in cases]
    )
    assert format_chats(df.limit(0), model).collect() == []


def test_untrained_model_preserves_all_text(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        "\n".join(turn["text"] for turn in untrained_model.turns("one\ntwo"))
        == "one\ntwo"
    )


def test_infers_unseen_roles_from_markers(spark, model):
    expected_turns = [
        ("user", "Add these"),
        ("assistant", "One moment."),
        ("tool", "12"),
        ("other", "hm"),
    ]
    transcript = "\n\n".join(f"{role.title()}: {text}" for role, text in expected_turns)
    for model_under_test in (
        model,
        fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA)),
    ):
        assert [
            tuple(turn.values()) for turn in model_under_test.turns(transcript)
        ] == expected_turns
