"""Remove passages duplicated from earlier documents, using Rabin-Karp window hashes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import (
    ensure_file_backed,
    select_keyed_texts,
    materialise,
    unused_column_name,
)
from dawnchorus.llm.exchange import Columns, run_exchange, joined
from dawnchorus.llm.words import range_hashes, run_bounds, split_words, string_hashes

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def _occurs_in_earlier_doc(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each window's hash also occurs in a document with a smaller id."""
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    doc_ids = doc_ids[order]
    min_doc_ids = np.minimum.reduceat(doc_ids, bounds[:-1])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > np.repeat(min_doc_ids, np.diff(bounds))
    return is_duplicate


def _build_window_requests(
    window: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, Columns, Columns]:
    """Record duplicate windows found within the chunk and build lookup requests for the rest."""
    words = split_words(chunk["text"])
    doc_ids = chunk["doc_id"].to_numpy()
    rows, starts = words.windows(window)
    hashes, partition_keys = (
        range_hashes(word_hashes[words.codes], starts, starts + window)
        for word_hashes in string_hashes(words.vocabulary)
    )
    window_doc_ids = doc_ids[rows]
    is_duplicate = _occurs_in_earlier_doc(hashes, window_doc_ids)
    notes = doc_ids, chunk["text_key"].to_numpy(), words.bounds, starts[is_duplicate]
    return (
        partition_keys[~is_duplicate],
        (hashes[~is_duplicate], window_doc_ids[~is_duplicate], starts[~is_duplicate]),
        notes,
    )


def _resolve_window_requests(hashes, doc_ids, starts) -> tuple[np.ndarray, Columns]:
    return _occurs_in_earlier_doc(hashes, doc_ids), [starts]


def _merge_windows(
    window: int, _: int, notes: Columns, replies: list[Columns]
) -> pa.Table:
    """Merge a chunk's adjacent or overlapping duplicate windows into maximal spans per document."""
    doc_ids, text_keys, bounds, local_starts = notes
    starts = np.sort(joined([[local_starts], *replies], 1)[0])
    rows = np.searchsorted(bounds, starts, side="right") - 1
    starts -= bounds[rows]
    is_new_span = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > window
    )
    span_bounds = run_bounds(is_new_span.cumsum())
    first_windows = span_bounds[:-1]
    last_windows = span_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [starts[first_windows], starts[last_windows] + window], ["start", "stop"]
    )
    row_offsets = run_bounds(rows[first_windows])
    affected_rows = rows[first_windows[row_offsets[:-1]]]
    return pa.table(
        {
            "doc_id": doc_ids[affected_rows],
            "text_key": text_keys[affected_rows],
            "spans": pa.ListArray.from_arrays(row_offsets, spans),
        }
    )


def find_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``spans`` for documents that repeat earlier passages.

    A span is a maximal zero-based word range ``[start, stop)`` covered by windows of ``window``
    words that also occur in a document with a smaller id. One 64-bit hash assigns a window to a
    bucket, and a second is compared within that bucket. Bucket size is independent of corpus size,
    so the false positive probability stays near 1e-13 per window.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_keyed_texts(
        ensure_file_backed(docs.select("doc_id", "text"))
    ).filter("doc_id IS NOT NULL")
    schema = f"doc_id bigint, text_key bigint, spans {_SPANS_TYPE}"
    spans = run_exchange(
        texts,
        partial(_build_window_requests, window),
        _resolve_window_requests,
        partial(_merge_windows, window),
        schema,
    )
    return materialise(spans).dropDuplicates(["doc_id", "text_key"])


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> dict:
    """Remove the words in each span, along with their trailing whitespace."""
    text_bytes = np.frombuffer(b" " + (text or b""), np.uint8)
    is_whitespace = (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
    is_word_start = is_whitespace[:-1] & ~is_whitespace[1:]
    if not spans:
        return {
            "text": text,
            "n_words": np.count_nonzero(is_word_start),
            "n_removed": 0,
        }
    offsets = np.append(np.flatnonzero(is_word_start), len(text))
    starts, stops = (
        np.array([span[field] for span in spans]) for field in ("start", "stop")
    )
    retained_ranges = zip([0, *offsets[stops]], [*offsets[starts], len(text)])
    return {
        "text": b"".join(text[start:stop] for start, stop in retained_ranges),
        "n_words": len(offsets) - 1,
        "n_removed": (stops - starts).sum(),
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"text": texts.type, "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    return pa.array(
        (
            _remove_spans(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, spans)
        ),
        result_type,
    )


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return every row with the spans from ``find_repeated_spans`` removed from its ``text``.

    Adds ``n_words`` and ``n_removed`` (both counted on the input text) and ``removed_spans``,
    overwriting columns with those names and preserving all others. The remaining text keeps its
    whitespace. Null or empty texts, texts shorter than a window and rows with a null id are
    returned unchanged. Duplicates within a document, or between rows with the same id, are not
    removed. Texts are never truncated, and empty input produces empty output.
    """
    docs = ensure_file_backed(docs)
    match_col = unused_column_name(docs, "found")
    result_col = unused_column_name(docs, "cut")
    spans = find_repeated_spans(docs, window).select(F.struct("*").alias(match_col))
    join_condition = [
        docs["doc_id"] == spans[match_col].doc_id,
        F.xxhash64("text") == spans[match_col].text_key,
    ]
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "text binary, n_words bigint, n_removed bigint"
    )
    return (
        docs.join(spans, join_condition, "left")
        .withColumn(
            result_col,
            remove_spans_udf(F.col("text").cast("binary"), F.col(match_col).spans),
        )
        .withColumns(
            {
                "text": F.col(result_col).text.cast("string"),
                "n_words": F.col(result_col).n_words,
                "n_removed": F.col(result_col).n_removed,
                "removed_spans": F.coalesce(
                    F.col(match_col).spans, F.array().cast(_SPANS_TYPE)
                ),
            }
        )
        .drop(match_col, result_col)
    )
