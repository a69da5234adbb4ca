"""Segment plain-text transcripts into speaker turns and render them in a single chat format.

A hidden Markov model has two states per role: a line that starts a turn and one that continues it.
It observes each line's speaker marker and surface features, and Viterbi decoding finds the most
likely state sequence for the whole transcript. Turn-taking therefore compensates for missing
markers and outweighs lines that only resemble one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.llm.transcript_lines import (
    FEATURE_SIZES,
    ROLES,
    Line,
    default_speaker_symbols,
    extract_line_features,
    parse_lines,
)

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_SMOOTHING = 0.1
# Priors: pseudocounts for each default speaker marker and each expected state transition, and a
# minimum probability that a turn of any other role comes next.
_IMAGINED_MARKERS, _IMAGINED_STEPS = 10.0, 1.0
_MIN_TURN_START_PROBABILITY = 0.005
_REPLY_ROLES = {
    "system": "user",
    "user": "assistant",
    "assistant": "user",
    "tool": "assistant",
}
_TURNS_TYPE = "array<struct<role: string, text: string>>"
# Special tokens that delimit a turn in the ChatML format.
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: transitions (including from the start state) and emissions."""

    transitions: np.ndarray
    emissions: np.ndarray

    def likeliest_states(self, symbols: np.ndarray) -> list[int]:
        """Return the Viterbi path. Requires at least one line; ties go to the lower state."""
        emission_scores = self.emissions[:, symbols].sum(axis=2).T
        best_scores = self.transitions[_START_STATE] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = best_scores[:, None] + self.transitions[:_START_STATE]
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + line_scores
        states = [best_scores.argmax()]
        for prev_states in reversed(backpointers):
            states.append(prev_states[states[-1]])
        return states[::-1]

    def turns(self, transcript: str | None) -> list[dict]:
        """Return each turn's ``role`` and ``text``, stripped of its marker and outer whitespace."""
        raw = (transcript or "").split("\n")
        if not (lines := parse_lines(raw)):
            return []
        decoded = zip(lines, self.likeliest_states(extract_line_features(lines)))
        turn_starts = [
            (line, ROLES[state // 2]) for line, state in decoded if state % 2 == 0
        ]
        turn_ends = [line.number for line, _ in turn_starts[1:]] + [len(raw)]
        return [
            {
                "role": role,
                "text": "\n".join([line.content, *raw[line.number + 1 : end]]).strip(),
            }
            for (line, role), end in zip(turn_starts, turn_ends)
        ]


def _states_from_labels(lines: list[Line], labels: list[dict]) -> list[int] | None:
    """Convert turn labels to one state per line; None if the first line does not start a turn."""
    role_by_line = {label["line"]: label["role"] for label in labels if label}
    states = []
    for line in lines:
        if line.number in role_by_line:
            role = role_by_line[line.number]
            states.append(2 * ROLES.index(role if role in ROLES else ROLES[-1]))
        elif not states:
            return None
        else:
            states.append(states[-1] | 1)
    return states


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's events per state: transitions, then emissions from ``_NUM_STATES`` on."""
    counts = np.zeros((_NUM_STATES + 1, _NUM_STATES + sum(FEATURE_SIZES)), np.int64)
    for batch in batches:
        for transcript, labels in zip(batch["transcript"], batch["labels"]):
            lines = parse_lines((transcript.as_py() or "").split("\n"))
            if states := _states_from_labels(lines, labels.as_py() or []):
                np.add.at(counts, ([_START_STATE, *states[:-1]], states), 1)
                np.add.at(
                    counts,
                    (
                        np.array(states)[:, None],
                        _NUM_STATES + extract_line_features(lines),
                    ),
                    1,
                )
    states, events = counts.nonzero()
    yield pa.record_batch(
        {"state": states, "event": events, "count": counts[states, events]}
    )


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    counts = counts + _SMOOTHING
    for role_index, role in enumerate(ROLES):
        next_states = [
            2 * role_index + 1,
            2 * ROLES.index(_REPLY_ROLES.get(role, "user")),
        ]
        counts[2 * role_index : 2 * role_index + 2, next_states] += _IMAGINED_STEPS
    counts[_START_STATE, 2 * ROLES.index("user")] += _IMAGINED_STEPS
    from_state, to_state = np.indices(counts.shape)
    new_turn = to_state % 2 == 0
    same_role = to_state // 2 == from_state // 2
    counts += (
        (new_turn & ~same_role)
        * _MIN_TURN_START_PROBABILITY
        * counts.sum(axis=1, keepdims=True)
    )
    return _to_log_probabilities(counts * (new_turn | same_role))


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate emission log probabilities, balancing the counts across roles.

    Each state's total is raised to that of the most frequent state of its type (turn start or
    continuation). Otherwise a rare role would score highest on any unusual line and be assigned
    to it. The added counts follow the distribution pooled over all roles, except for the speaker
    feature of turn-start states, where each role's own counts are scaled up.
    """
    speaker_counts, *features = np.split(
        counts.copy(), np.cumsum(FEATURE_SIZES[:-1]), axis=1
    )
    for role_index, role in enumerate(ROLES):
        speaker_counts[
            2 * role_index, default_speaker_symbols(role)
        ] += _IMAGINED_MARKERS
    speaker_counts[1::2, default_speaker_symbols(None)] += _IMAGINED_MARKERS
    totals = speaker_counts[::2].sum(axis=1, keepdims=True)
    speaker_counts[::2] *= totals.max() / totals
    for group in [
        speaker_counts[1::2],
        *(feature[parity::2] for feature in features for parity in (0, 1)),
    ]:
        totals = group.sum(axis=1, keepdims=True)
        group += (totals.max() - totals) * group.sum(axis=0) / max(totals.sum(), 1)
    return np.hstack(
        [
            _to_log_probabilities(feature + _SMOOTHING)
            for feature in (speaker_counts, *features)
        ]
    )


def fit_transcript_model(labelled_df: DataFrame) -> TranscriptModel:
    """Fit the HMM from transition and emission counts over ``transcript`` and ``labels``.

    ``labels`` lists the ``role`` of each turn and the zero-based ``line`` on which it starts.
    A null or unknown role is treated as ``other``. Rows without a transcript or labels are ignored,
    and a role without training examples is still recognised by its default markers.
    """
    train_df = labelled_df.select(
        F.make_valid_utf8("transcript").alias("transcript"), "labels"
    )
    events_df = train_df.mapInArrow(
        _count_events, "state bigint, event bigint, count bigint"
    )
    counts = np.zeros((_NUM_STATES + 1, _NUM_STATES + sum(FEATURE_SIZES)))
    for state, event, count in (
        events_df.groupBy("state", "event").sum("count").collect()
    ):
        counts[state, event] = count
    return TranscriptModel(
        _estimate_transitions(counts[:, :_NUM_STATES]),
        _estimate_emissions(counts[:_START_STATE, _NUM_STATES:]),
    )


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping its special tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn.text, r"<\|(im_start|im_end)\|>", "<| $1 |>")
        return F.concat(
            F.lit(_TURN_START), turn.role, F.lit("\n"), text, F.lit(f"{_TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render_turn), "")


def format_chats(df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add ``turns``, parsed from ``transcript``, and ``chat``, their ChatML rendering.

    Transcripts of any length are parsed in full, and every non-blank line is assigned to a turn.
    Null and blank transcripts yield no turns and an empty chat. Rows are processed independently,
    so null ids and duplicate rows have no effect. Existing ``turns`` and ``chat`` columns are
    overwritten and all others are preserved. Empty input returns an empty DataFrame.
    """

    def parse_turns(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
        return pa.array((model.turns(text.as_py()) for text in texts), arrow_type)

    turns = F.arrow_udf(parse_turns, _TURNS_TYPE)(F.make_valid_utf8("transcript"))
    return df.withColumn("turns", turns).withColumn("chat", render_chat(F.col("turns")))
