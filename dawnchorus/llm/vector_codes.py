"""Compress vectors to one byte per subvector using product quantisation with exact integers.

Each vector is split into equal-width subvectors, and each subvector is replaced by the index of the
nearest entry in its subspace's codebook (Jégou, Douze and Schmid 2011). A task buffers its vectors
into large blocks and builds a ``SubvectorTrie`` of the distinct subvectors in each subspace. Each
leaf is added to the sum for its nearest entry, weighted by its frequency. Only these partial sums
are shuffled, never the vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import ensure_file_backed, unused_column_name
from dawnchorus.llm.part_trie import SubvectorTrie
from dawnchorus.llm.vectors import (
    MAX_LONG,
    quantise_vectors,
    clamp_to_long,
    as_matrix,
    is_finite,
    update_centroids,
    weighted_group_sums,
    upcast_for_distances,
)

# Vector components per block. Larger blocks let more vectors share prefixes in the same trie.
BLOCK_VALUES = 2 << 20
_MAX_CODEBOOK_ENTRIES = 256
_CODEBOOK_SCHEMA = (
    "part int, entries array<array<bigint>>, dimensions int, scale bigint"
)


def _subvector_width(dimensions: int, parts: int) -> int:
    return max(1, math.ceil(dimensions / parts))


def _split_subvectors(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Quantise, zero-pad and split vectors into an array of shape (parts, vectors, width)."""
    quantised = quantise_vectors(vectors, scale)
    width = _subvector_width(quantised.shape[1], parts)
    padded = np.pad(quantised, ((0, 0), (0, parts * width - quantised.shape[1])))
    return padded.reshape(len(quantised), parts, width).swapaxes(0, 1)


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks for vectors with ``dimensions`` components.

    ``entries`` has shape (subspaces, entries per codebook, subvector width).
    """

    entries: np.ndarray
    dimensions: int
    scale: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``part``. Save these with the codes, as decoding requires them."""
        codebooks = enumerate(self.entries.tolist())
        return spark.createDataFrame(
            [(*row, self.dimensions, self.scale) for row in codebooks], _CODEBOOK_SCHEMA
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load codebooks from ``to_table`` output to decode stored codes or encode new vectors."""
        rows = (
            table.select("part", "entries", "dimensions", "scale")
            .toArrow()
            .sort_by("part")
        )
        if not len(rows) or rows["part"].to_pylist() != list(range(len(rows))):
            raise ValueError(
                "The parts must be numbered 0, 1, ... without gaps or repeats"
            )
        dimensions, scale = (rows[name][0].as_py() for name in ("dimensions", "scale"))
        entries = as_matrix(rows["entries"].combine_chunks().flatten())
        shape = (
            len(rows),
            len(entries) // len(rows),
            _subvector_width(dimensions, len(rows)),
        )
        return cls(entries.reshape(shape), dimensions, scale)

    def _blocks(self, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer, num_rows = [], 0
        for vectors in arrays:
            buffer.append(vectors)
            num_rows += len(vectors)
            if num_rows * max(self.dimensions, len(self.entries)) >= BLOCK_VALUES:
                yield pa.concat_arrays(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield pa.concat_arrays(buffer)

    def _tries(self, vectors: pa.Array) -> Iterator[tuple[SubvectorTrie, np.ndarray]]:
        """Return a (trie, codebook) pair for each subspace."""
        return zip(
            map(
                SubvectorTrie, _split_subvectors(vectors, self.scale, len(self.entries))
            ),
            self.entries,
        )

    def _tallies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for vectors in self._blocks(batch["embedding"] for batch in batches):
            yield np.stack(
                [
                    weighted_group_sums(
                        *upcast_for_distances(trie.leaves),
                        trie.weights,
                        trie.nearest(codebook)[0],
                        len(codebook),
                    )
                    for trie, codebook in self._tries(vectors)
                ]
            )

    def refined(self, vectors: DataFrame) -> Self:
        """Return the codebooks after one k-means iteration.

        Each entry becomes the floored mean of its assigned subvectors, if it has any.
        """
        return replace(
            self, entries=update_centroids(self.entries, vectors, self._tallies)
        )

    def _coded(self, vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        codes = np.zeros((len(vectors), len(self.entries)), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        tries = self._tries(vectors.drop_null()) if is_valid.any() else ()
        for subspace, (trie, codebook) in enumerate(tries):
            entry_indices, distances = trie.nearest(codebook)
            codes[is_valid, subspace] = entry_indices[trie.leaf_of]
            headroom = MAX_LONG - errors[is_valid]
            errors[is_valid] += np.minimum(
                clamp_to_long(distances)[trie.leaf_of], headroom
            )
        fields = [pa.array(map(bytes, codes), pa.binary()), pa.array(errors)]
        return pa.StructArray.from_arrays(
            fields, ["code", "error"], mask=pa.array(~is_valid)
        )

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Add the ``code`` and squared quantisation ``error`` of each row's ``embedding``.

        Ties go to the lowest entry index, and errors saturate at ``MAX_LONG``. Both columns are
        null if the vector is null, has a different dimension or contains a null or non-finite
        component, or if the codebooks are empty. Rows are encoded independently, so null ids and
        duplicate rows have no effect. Existing ``code`` and ``error`` columns are replaced; all
        other columns are preserved.
        """

        def encode_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._coded, self._blocks(arrays))

        is_encodable = (
            F.lit(self.entries.size > 0)
            & (F.size("embedding") == self.dimensions)
            & is_finite()
        )
        encode_udf = F.arrow_udf(encode_blocks, "struct<code: binary, error: bigint>")
        temp_col = unused_column_name(embeddings, "coded")
        encoded = embeddings.withColumn(
            temp_col, encode_udf(F.when(is_encodable, F.col("embedding")))
        )
        return encoded.withColumns(
            {name: encoded[temp_col][name] for name in ("code", "error")}
        ).drop(temp_col)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct an integer vector, approximately ``scale`` times the original, from a code."""

        def decode_batch(codes: pa.Array) -> pa.Array:
            entry_indices = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            )
            num_subspaces, _, width = self.entries.shape
            subvectors = self.entries[
                np.arange(num_subspaces), entry_indices.reshape(-1, num_subspaces)
            ]
            values = subvectors.reshape(-1, num_subspaces * width)[
                :, : self.dimensions
            ].ravel()
            end_offsets = (
                np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False))
                * self.dimensions
            )
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), values, mask=codes.is_null()
            )

        return F.arrow_udf(decode_batch, "array<bigint>")(code)


def fit_codebooks(
    embeddings: DataFrame, parts: int, entries: int, scale: int = 256, passes: int = 2
) -> Codebooks:
    """Fit a codebook of up to 256 ``entries`` for each of ``parts`` subspaces, using all vectors.

    Components are quantised to floor(scale * x). The codebooks are initialised from the vectors
    with the smallest ``vec_id`` (nulls last) and updated by ``refined`` on each pass. If there are
    fewer vectors than ``entries``, each codebook has one entry per vector, or none for empty input.

    The codebooks use the most common vector dimension, with ties going to the largest. Vectors are
    zero-padded if that dimension is not divisible by ``parts``. Vectors that have a different
    dimension, are null, or contain a null or non-finite component are excluded. Duplicate rows
    each count, and other columns are ignored.
    """
    if not 1 <= entries <= _MAX_CODEBOOK_ENTRIES or min(parts, scale) < 1:
        raise ValueError(
            f"Give 1 to {_MAX_CODEBOOK_ENTRIES} entries, and positive parts and scale"
        )
    finite_vectors = ensure_file_backed(
        embeddings.select("vec_id", "embedding")
    ).filter(is_finite())
    dimension_counts = finite_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimensions = (
        dimension_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 0
    )
    training_vectors = finite_vectors.filter(F.size("embedding") == dimensions)
    initial_vectors = (
        training_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _split_subvectors(initial_vectors["embedding"], scale, parts), dimensions, scale
    )
    for _ in range(passes if len(initial_vectors) else 0):
        codebooks = codebooks.refined(training_vectors.select("embedding"))
    return codebooks
