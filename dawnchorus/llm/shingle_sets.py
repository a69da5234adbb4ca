"""Build each document's set of word n-grams, keeping only what the similarity join needs."""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from dawnchorus.llm.corpus import ensure_file_backed, select_keyed_texts, materialise
from dawnchorus.llm.exchange import Columns, run_exchange, joined
from dawnchorus.llm.words import offsets_from_counts, run_bounds, split_words

_ROW_BITS = 18
_SCHEMA = (
    "node bigint, doc_id bigint, text_key bigint, size bigint, digest binary, rank bigint, "
    "shared bigint, prefix array<bigint>, segments array<array<bigint>>"
)
_PROFILE_ARROW_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "rank": pa.int64(),
        "shared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "segments": pa.list_(pa.list_(pa.int64())),
    }
)


def _build_ngram_requests(
    length: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, Columns, Columns]:
    """Build one request per distinct n-gram for its first row, recording its other rows locally."""
    rows, hashes = split_words(pc.ascii_lower(chunk["text"])).shingles(length)
    grams, codes = np.unique(hashes, return_inverse=True)
    postings = np.sort(codes << _ROW_BITS | rows)
    codes, rows = np.divmod(postings[run_bounds(postings)[:-1]], 1 << _ROW_BITS)
    bounds = run_bounds(codes)
    is_repeat = np.diff(codes, prepend=-1) == 0
    notes = (
        chunk["doc_id"].fill_null(0).to_numpy(),
        chunk["doc_id"].is_null().cast(pa.int64()).to_numpy(),
        chunk["text_key"].to_numpy(),
        np.bincount(rows, minlength=len(chunk)),
        grams[codes[is_repeat]],
        rows[is_repeat],
    )
    return grams, (grams, np.diff(bounds), rows[bounds[:-1]]), notes


def _count_document_frequencies(grams, holders, rows) -> tuple[np.ndarray, Columns]:
    """Compute each n-gram's document frequency, replying only where it is greater than one."""
    codes = np.unique(grams, return_inverse=True)[1]
    doc_frequencies = np.bincount(codes, holders).astype(np.int64)[codes]
    return doc_frequencies > 1, (grams, doc_frequencies, rows)


def _build_set_profile(
    node: int, size: int, min_overlap: int, grams, holders, split_points: np.ndarray
) -> dict:
    """Profile a set of ``size`` n-grams from the sorted subset it shares with other documents."""
    prefix_indices = np.argsort(holders, kind="stable")[: len(grams) - min_overlap + 1]
    digest = xxhash.xxh3_128(
        grams.tobytes(), seed=0 if len(grams) == size else node + 1
    )
    mean_log_frequency = np.log(holders[prefix_indices]).sum() / (
        size - min_overlap + 1
    )
    return {
        "digest": digest.digest(),
        "rank": int(mean_log_frequency * 2**20) << 32 | digest.intdigest() >> 96,
        "shared": len(grams),
        "prefix": grams[prefix_indices],
        "segments": np.split(grams, np.searchsorted(grams, split_points)),
    }


def _build_set_profiles(
    threshold: Fraction,
    fragments: int,
    chunk: int,
    notes: Columns,
    replies: list[Columns],
) -> pa.Table:
    doc_ids, id_is_null, text_keys, sizes, repeat_grams, repeat_rows = notes
    grams, doc_frequencies, rows = joined(replies, 3)
    order = np.argsort(grams)
    grams = grams[order]
    doc_frequencies = doc_frequencies[order]
    rows = np.concatenate([rows[order], repeat_rows])
    codes = np.concatenate(
        [np.arange(len(grams)), np.searchsorted(grams, repeat_grams)]
    )
    codes = np.sort(rows << 40 | codes) & (1 << 40) - 1
    bounds = offsets_from_counts(np.bincount(rows, minlength=len(sizes)))

    split_points = np.array(
        [(k << 64) // fragments - (1 << 63) for k in range(1, fragments)], np.int64
    )
    nodes = chunk << _ROW_BITS | np.arange(len(sizes))
    profiles = []
    for node, size, start, stop in zip(
        nodes.tolist(), sizes.tolist(), bounds, bounds[1:]
    ):
        doc_codes = codes[start:stop]
        min_overlap = math.ceil(threshold * size)
        can_match = 0 < min_overlap <= len(doc_codes)
        profiles.append(
            _build_set_profile(
                node,
                size,
                min_overlap,
                grams[doc_codes],
                doc_frequencies[doc_codes],
                split_points,
            )
            if can_match
            else {}
        )
    columns = [nodes, pa.array(doc_ids, mask=id_is_null > 0), text_keys, sizes]
    names = ["node", "doc_id", "text_key", "size", *_PROFILE_ARROW_TYPE.names]
    return pa.table(columns + pa.array(profiles, _PROFILE_ARROW_TYPE).flatten(), names)


def build_shingle_sets(
    docs: DataFrame, length: int, threshold: Fraction, fragments: int
) -> DataFrame:
    """Return a unique ``node``, ``doc_id``, ``text_key`` and shingle set ``size`` for each row.

    Document frequencies are computed over the whole corpus. N-grams found in only one document are
    dropped because they cannot contribute to an overlap. If enough remain to reach the threshold,
    these columns are also populated:

    - ``segments``: the ``shared`` n-grams, sorted by 64-bit hash and partitioned into
      ``fragments`` equal ranges of the hash space;
    - ``prefix``: the rarest shared n-grams; any two matching sets have one of these in common;
    - ``rank``: increases with prefix frequency, so the original ranks above its near-duplicates;
    - ``digest``: a hash that is equal for identical sets.
    """
    texts = select_keyed_texts(ensure_file_backed(docs.select("doc_id", "text")))
    build_profiles = partial(_build_set_profiles, threshold, fragments)
    return materialise(
        run_exchange(
            texts,
            partial(_build_ngram_requests, length),
            _count_document_frequencies,
            build_profiles,
            _SCHEMA,
        )
    )
