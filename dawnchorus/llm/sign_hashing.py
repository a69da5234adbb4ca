"""Random-hyperplane locality-sensitive hashing (LSH) for vectors (Charikar 2002).

A hyperplane separates two vectors with probability angle / pi. Each vector gets one signature of
sign bits, and each table is keyed by its own random subset of those bits. From the signatures
alone, a task can therefore find the first table in which a pair collides and decide whether the
pair is close enough to justify comparing the full vectors.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions.values import typed_literal

SIGNATURE_WORDS = 4
# A signature is stored as one column per 64-bit word.
SIGNATURE_COLUMNS = [f"signs_{word}" for word in range(SIGNATURE_WORDS)]
SIGNATURE_SCHEMA = ", ".join(f"{name} bigint" for name in SIGNATURE_COLUMNS)
_NUM_HYPERPLANES = 64 * SIGNATURE_WORDS
_COMPONENTS_PER_STEP = 4_096


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)


def compute_signatures(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return each vector's signature as a row of 64-bit words, with one bit per hyperplane."""
    rng = np.random.default_rng([seed, 0])
    projections = np.zeros((len(vectors), _NUM_HYPERPLANES))
    for start in range(0, vectors.shape[1], _COMPONENTS_PER_STEP):
        components = vectors[:, start : start + _COMPONENTS_PER_STEP]
        projections += components @ rng.standard_normal(
            (components.shape[1], _NUM_HYPERPLANES)
        )
    return _pack_bits(projections > 0)


@dataclass(frozen=True)
class LshTables:
    """LSH bit ``masks`` (one row per table) and the maximum Hamming distance for candidates."""

    masks: np.ndarray
    most_differing: int

    def candidates(
        self, table_index: int, left: np.ndarray, right: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Return a bucket's ``allowed`` pairs within the Hamming limit and in no earlier table."""
        hamming_distances = np.zeros(allowed.shape, np.uint16)
        for left_words, right_words in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            hamming_distances += np.bitwise_count(left_words[:, None] ^ right_words)
        pairs = np.array(
            (allowed & (hamming_distances <= self.most_differing)).nonzero()
        )
        differing_bits = left[pairs[0]] ^ right[pairs[1]]
        for mask in self.masks[:table_index]:
            if not pairs.size:
                break
            no_collision = (differing_bits & mask).any(axis=1)
            pairs = pairs[:, no_collision]
            differing_bits = differing_bits[no_collision]
        return pairs


def assign_lsh_buckets(
    signatures: DataFrame,
    tables: LshTables,
    table_indices: Iterable[int],
    *keep_columns: str,
) -> DataFrame:
    """Emit each signature and its ``keep_columns`` once per given ``table``, with a ``bucket``."""
    table_masks = [
        {"table": index, "mask": tables.masks[index].tolist()}
        for index in table_indices
    ]
    exploded_masks = F.inline(
        typed_literal(table_masks, "array<struct<table: int, mask: array<bigint>>>")
    )
    bucket_key = [
        F.col(name).bitwiseAND(F.col("mask")[word])
        for word, name in enumerate(SIGNATURE_COLUMNS)
    ]
    entries = signatures.select(
        *keep_columns, "length", *SIGNATURE_COLUMNS, exploded_masks
    )
    return entries.withColumn(
        "bucket", F.xxhash64("table", "length", *bucket_key)
    ).drop("length", "mask")


def build_lsh_tables(
    bits: int, threshold: float, miss_chance: float, seed: int
) -> LshTables:
    """Build the fewest ``bits``-bit tables with a false negative rate of at most ``miss_chance``.

    The rate applies to a pair at the similarity threshold, whose Hamming distance is binomially
    distributed. Given that distance, the tables miss the pair independently. A tenth of the error
    budget is reserved for pairs that exceed the Hamming limit.
    """
    p_differ = math.acos(threshold) / math.pi
    distances = range(_NUM_HYPERPLANES + 1)
    distance_pmf = np.array(
        [
            math.comb(_NUM_HYPERPLANES, n)
            * p_differ**n
            * (1 - p_differ) ** (_NUM_HYPERPLANES - n)
            for n in distances
        ]
    )
    tail_probs = np.append(np.cumsum(distance_pmf[:0:-1])[::-1], 0)
    max_distance = int((tail_probs <= miss_chance / 10).argmax())
    collision_probs = np.array(
        [
            math.comb(_NUM_HYPERPLANES - n, bits) / math.comb(_NUM_HYPERPLANES, bits)
            for n in distances
        ]
    )
    collision_probs[max_distance + 1 :] = 0
    num_tables = next(
        n for n in count(1) if distance_pmf @ (1 - collision_probs) ** n <= miss_chance
    )
    bit_masks = np.tile(np.arange(_NUM_HYPERPLANES) < bits, (num_tables, 1))
    return LshTables(
        _pack_bits(np.random.default_rng([seed, 1]).permuted(bit_masks, axis=1)),
        max_distance,
    )
