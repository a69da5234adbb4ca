"""Encode the lines of a plain-text transcript as observations for a hidden Markov model."""

import re
from bisect import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np

# The last role is the fallback for unknown or missing roles.
ROLES = ("system", "user", "assistant", "tool", "other")
# Common speaker labels for each role, in the same order as ROLES.
_ROLE_WORDS = (
    {"system", "sys", "instructions", "context"},
    {"user", "human", "customer", "me", "you", "q", "question", "prompt"},
    {"assistant", "ai", "bot", "agent", "model", "a", "answer", "response"},
    {"tool", "function", "observation"},
    {"other", "unknown"},
)
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,23}){0,2})"
_MARKER_STYLES = (
    rf"<\|{_SPEAKER_NAME_PATTERN}\|>",
    rf"#{{1,4}} {_SPEAKER_NAME_PATTERN}:",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?",
    rf"<{_SPEAKER_NAME_PATTERN}>",
    rf"{_SPEAKER_NAME_PATTERN}:",
)
_MARKER_PATTERN = re.compile(
    rf"(?:\[[\d:]+\] )?(?:{'|'.join(_MARKER_STYLES)})(?: |\r?$)"
)
_LENGTH_BIN_EDGES = (1, 20, 80, 320)
# Speaker categories: no speaker, each role, the two main personal names, and any other name.
_NUM_SPEAKER_SYMBOLS = len(ROLES) + 4
_UNNAMED, _BY_ROLE, _BY_NAME = range(3)

# Cardinality of each feature: naming scheme x speaker, code fence flag x marker style,
# naming scheme x gap before the line, length bin, and final punctuation.
FEATURE_SIZES = (3 * _NUM_SPEAKER_SYMBOLS, 2 * 3, 3 * 3, len(_LENGTH_BIN_EDGES) + 1, 3)
_FEATURE_OFFSETS = np.cumsum((0, *FEATURE_SIZES[:-1]))


class Line(NamedTuple):
    """A non-blank line, split into its candidate speaker marker (if any) and its content."""

    number: int
    style: int
    name: str
    content: str
    fenced: bool


def parse_lines(lines: list[str]) -> list[Line]:
    """Parse the non-blank lines, preserving their original line numbers."""
    fence_lines = [
        line_no for line_no, line in enumerate(lines) if line.count("```") % 2
    ]
    del fence_lines[len(fence_lines) // 2 * 2 :]
    parsed = []
    for line_no, line in enumerate(lines):
        in_fence = bisect(fence_lines, line_no - 1) % 2 == 1
        if marker := _MARKER_PATTERN.match(line):
            name = marker[marker.lastindex].lower()
            parsed.append(
                Line(line_no, marker.lastindex, name, line[marker.end() :], in_fence)
            )
        elif line.strip():
            parsed.append(Line(line_no, 0, "", line, in_fence))
    return parsed


def _encode_speaker(name: str, personal_names: list[str]) -> int:
    """Return the speaker category: 0 if unnamed, then each role, each main name, and any other."""
    categories = ({""}, *_ROLE_WORDS, personal_names[:1], personal_names[1:])
    return next(
        (index for index, names in enumerate(categories) if name in names),
        len(categories),
    )


def default_speaker_symbols(role: str | None) -> list[int]:
    """Return the symbols for a role's label and personal name, or the unnamed symbols for None."""
    speaker = (None, *ROLES).index(role)
    role_symbols = [
        scheme * _NUM_SPEAKER_SYMBOLS + speaker
        for scheme in (_UNNAMED, _BY_ROLE, _BY_NAME)
    ]
    name_indices = [
        i
        for i, named_role in enumerate(("user", "assistant"), len(ROLES) + 1)
        if named_role == role
    ]
    return role_symbols + [
        _BY_NAME * _NUM_SPEAKER_SYMBOLS + index for index in name_indices
    ]


def extract_line_features(lines: list[Line]) -> np.ndarray:
    """Return a matrix of observation symbols with one row per line and one column per feature.

    Markers are encoded relative to the transcript's primary marker style (that of the first line,
    or else the most common) and its naming scheme (role labels, personal names or unnamed).
    """
    marked_lines = [line for line in lines if line.style and not line.fenced]
    primary_style = max(
        style_counts := Counter(line.style for line in marked_lines),
        key=style_counts.get,
        default=0,
    )
    if marked_lines and marked_lines[0] is lines[0]:
        primary_style = lines[0].style
    name_counts = Counter(
        line.name for line in marked_lines if line.style == primary_style
    )
    non_role_counts = Counter(
        {
            name: n
            for name, n in name_counts.items()
            if name not in set.union(*_ROLE_WORDS)
        }
    )
    top_names = dict(non_role_counts.most_common(2))
    personal_names = [name for name in non_role_counts if name in top_names]
    has_role_words = not name_counts.keys().isdisjoint(_ROLE_WORDS[1] | _ROLE_WORDS[2])
    has_names = name_counts.total() > 2 or marked_lines[:1] == lines[:1]
    scheme = _BY_ROLE if has_role_words else _BY_NAME if has_names else _UNNAMED

    symbols = []
    for previous, line in zip([None, *lines], lines):
        style = 0 if not line.style else 1 if line.style == primary_style else 2
        gap = 0 if previous is None else 1 if line.number > previous.number + 1 else 2
        last_char = line.content.rstrip()[-1:]
        symbols.append(
            (
                scheme * _NUM_SPEAKER_SYMBOLS
                + _encode_speaker(line.name, personal_names),
                line.fenced * 3 + style,
                scheme * 3 + gap,
                bisect(_LENGTH_BIN_EDGES, len(line.content)),
                0 if last_char == "?" else 1 if last_char in (".", "!") else 2,
            )
        )
    return (
        np.array(symbols, np.int64).reshape(-1, len(FEATURE_SIZES)) + _FEATURE_OFFSETS
    )
