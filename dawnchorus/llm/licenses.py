"""Find license notices anywhere in a text.

Each text is scanned with sliding windows of shingles, in a few sizes based on template length.
MinHash LSH retrieves candidate templates for each window, and exact containment verifies them. The
band count is derived from the minimum similarity between a true match and its window, which bounds
the false negative rate. Templates are shipped in the task closure, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import materialise
from dawnchorus.llm.license_templates import TEMPLATES
from dawnchorus.llm.words import offsets_from_counts, iter_text_chunks, split_words

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# A larger catalogue is scanned in several passes, so that tasks never hold more than this.
TEMPLATES_PER_PASS = 10_000
_PREFILTER_BITS = 22
_MATCHES_TYPE = "array<struct<lead: int, license: string, containment: double, start: long, stop: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "lead": pa.int32(),
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_REQUIRED_PATTERN = re.compile(r"\{\{(.*?)\}\}", re.DOTALL)
# An SPDX tag and its terminator. A sentinel letter is appended so "MIT" does not match "MIT-0".
_SPDX_TAG_PATTERN = (
    r"(spdx-license-identifier:\W*\w[\w.-]*?)(-only|-or-later|[.-]*(?:[^\w.-]|$))"
)
_SPDX_TAG_REPLACEMENT = r"\1ǂ\2"


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray
    required: frozenset[int]


class _Match(NamedTuple):
    lead: int
    license: str
    containment: float
    start: int
    stop: int


def required_band_count(similarity: float, miss_chance: float) -> int:
    """Return the fewest LSH bands with a miss rate of at most ``miss_chance`` at ``similarity``."""
    return math.ceil(math.log(miss_chance) / math.log1p(-(similarity**ROWS_PER_BAND)))


def _compute_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, ignoring case and punctuation, and the offsets of each text."""
    tagged = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SPDX_TAG_PATTERN, _SPDX_TAG_REPLACEMENT
    )
    normalised = pc.replace_substring_regex(tagged, r"[^\pL\pN \n]+", " ")
    rows, hashes = split_words(normalised).shingles(SHINGLE_WORDS)
    return hashes.view(np.uint64), offsets_from_counts(
        np.bincount(rows, minlength=len(texts))
    )


class _BandIndex:
    """An LSH index of templates with up to ``stride`` shingles.

    Query windows are ``2 * stride`` shingles long and start ``stride`` shingles apart.
    """

    def __init__(
        self,
        templates: list[_Template],
        stride: int,
        min_containment: float,
        miss_chance: float,
    ):
        self.templates = templates
        self.stride = stride
        self.least = min_containment
        min_size = min(len(template.shingles) for template in templates)
        self.fewest_shared = math.ceil(min_containment * min_size - 1e-9)
        # Lower bound on the Jaccard similarity between a matching template and its window.
        similarity = (
            min_containment * min_size / (2 * stride + (1 - min_containment) * min_size)
        )
        num_hashes = required_band_count(similarity, miss_chance) * ROWS_PER_BAND
        self.masks, self.factors = np.random.default_rng(0).integers(
            0, 1 << 64, (2, num_hashes, 1), "u8"
        )
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.buckets = defaultdict(list)
        for template_id, (_, shingles, _) in enumerate(templates):
            self.sieve[shingles >> 64 - _PREFILTER_BITS] = True
            for key in self._band_keys(shingles):
                self.buckets[key].append(template_id)

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        signature = ((shingles ^ self.masks) * (self.factors | 1)).min(axis=1)
        return signature.reshape(-1, ROWS_PER_BAND).sum(axis=1).tolist()

    def _windows(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the text index and start of each window with enough prefilter hits to match."""
        hits = np.flatnonzero(self.sieve[shingles >> 64 - _PREFILTER_BITS])
        text_starts = offsets[np.searchsorted(offsets, hits, side="right") - 1]
        starts = hits - (hits - text_starts) % self.stride
        starts = np.concatenate([starts, starts[starts > text_starts] - self.stride])
        starts, counts = np.unique(starts, return_counts=True)
        starts = starts[counts >= self.fewest_shared]
        return zip(np.searchsorted(offsets, starts, side="right") - 1, starts)

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield a (text index, match) pair for each verified match."""
        for row, start in self._windows(shingles, offsets):
            window = shingles[start : min(start + 2 * self.stride, offsets[row + 1])]
            colliding_keys = self.buckets.keys() & self._band_keys(window)
            for template_id in {
                candidate for key in colliding_keys for candidate in self.buckets[key]
            }:
                license_id, template, required = self.templates[template_id]
                in_template = np.isin(window, template)
                shared = set(window[in_template].tolist())
                containment = len(shared) / len(template)
                if containment >= self.least and required <= shared:
                    first, last = (
                        np.flatnonzero(in_template)[[0, -1]] + start - offsets[row]
                    )
                    score = 2 * len(shared) - len(template)
                    yield row, _Match(
                        score, license_id, containment, first, last + SHINGLE_WORDS
                    )


def _build_indexes(
    templates: Sequence[tuple[str, str]], min_containment: float, miss_chance: float
) -> list[_BandIndex]:
    shingles, offsets = _compute_shingles(
        pa.array([text for _, text in templates], pa.string())
    )
    by_stride = defaultdict(list)
    for (license_id, text), template_shingles in zip(
        templates, np.split(shingles, offsets[1:])
    ):
        if len(template_shingles):
            # The stride allows for 25% extra words, such as names inserted into a notice.
            stride = 1 << math.ceil(math.log2(1.25 * len(template_shingles)))
            required, _ = _compute_shingles(
                pa.array(_REQUIRED_PATTERN.findall(text), pa.string())
            )
            template = _Template(
                license_id, np.unique(template_shingles), frozenset(required.tolist())
            )
            by_stride[stride].append(template)
    return [
        _BandIndex(group, stride, min_containment, miss_chance)
        for stride, group in by_stride.items()
    ]


def _select_best_matches(matches: set[_Match]) -> list[dict]:
    """Resolve mostly overlapping matches by highest ``lead`` (matched minus missing shingles)."""
    selected = []
    selected_by_position = defaultdict(list)
    for match in sorted(matches, key=lambda m: (-m.lead, m.license, m.start, m.stop)):
        # Any span that covers more than half of a match must cover its middle word.
        overlapping = selected_by_position[(match.start + match.stop) // 2]
        overlaps = (
            min(match.stop, other.stop) - max(match.start, other.start)
            for other in overlapping
        )
        if all(2 * overlap <= match.stop - match.start for overlap in overlaps):
            selected.append(match)
            for position in range(match.start, match.stop):
                selected_by_position[position].append(match)
    return [
        match._asdict() for match in sorted(selected, key=lambda match: match.start)
    ]


def _match_templates(
    templates: Sequence[tuple[str, str]],
    min_containment: float,
    miss_chance: float,
    is_last: bool,
) -> Column:
    """Merge new matches with ``license_matches``, keeping only the best on the last pass."""

    def to_records(matches: set[_Match]) -> list[dict]:
        return (
            _select_best_matches(matches)
            if is_last
            else [match._asdict() for match in matches]
        )

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        indexes = _build_indexes(templates, min_containment, miss_chance)
        for chunk in iter_text_chunks(
            pa.record_batch(list(batch), ["text", "earlier"]) for batch in batches
        ):
            shingles, offsets = _compute_shingles(chunk["text"])
            matches_by_row = [
                {_Match(**m) for m in previous or ()}
                for previous in chunk["earlier"].to_pylist()
            ]
            for index in indexes:
                for row, match in index.matches(shingles, offsets):
                    matches_by_row[row].add(match)
            yield pa.array(map(to_records, matches_by_row), pa.list_(_MATCH_ARROW_TYPE))

    return F.arrow_udf(scan, _MATCHES_TYPE)(
        F.make_valid_utf8("text"), "license_matches"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Add ``license_matches`` in text order and the sorted, distinct ``licenses`` to each row.

    ``templates`` holds any number of (license, notice) pairs. A template matches a window that
    contains at least the fraction ``containment`` of its three-word shingles, and every required
    phrase of three or more words marked with double braces. LSH misses such a window with
    probability at most ``miss_chance``. A match spans the word positions ``[start, stop)``, where
    a word is a run of letters and digits. Overlapping matches resolve to the closest template,
    with ties broken by license name.

    Texts of any length are scanned in full, and null or empty texts have no matches. Rows are
    processed independently, so null ids and duplicates have no effect. Existing columns with the
    two output names are overwritten and all others are preserved. Empty input gives empty output.
    """
    if not 0 < containment <= 1:
        raise ValueError("Give a containment in (0, 1]")
    *earlier_batches, last_batch = list(batched(templates, TEMPLATES_PER_PASS)) or [()]
    docs = docs.withColumn("license_matches", F.lit(None).cast(_MATCHES_TYPE))
    for batch in earlier_batches:
        accumulated_matches = _match_templates(
            batch, containment, miss_chance, is_last=False
        )
        docs = materialise(docs.withColumn("license_matches", accumulated_matches))
    best = F.transform(
        _match_templates(last_batch, containment, miss_chance, True),
        lambda m: m.dropFields("lead"),
    )
    licenses = F.array_sort(F.array_distinct("license_matches.license"))
    return docs.withColumn("license_matches", best).withColumn("licenses", licenses)
