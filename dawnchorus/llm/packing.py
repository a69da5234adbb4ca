"""Pack documents into fixed-length training sequences, splitting only those that are too long."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dawnchorus.llm.bin_completion import solve_bin_packing
from dawnchorus.llm.corpus import ensure_file_backed, materialise
from dawnchorus.llm.tokens import tokenize_into_pieces
from dawnchorus.llm.words import offsets_from_counts
from dawnchorus.operators.joins import unique_key_join

# A rough estimate, used only to choose the number of batches.
_BYTES_PER_TOKEN = 4
_PLACEMENT_SCHEMA = "sequence_id long, offset long, batch long, batch_bound long, optimal boolean, is_tail boolean"


def _assign_bins(
    items: pa.Table, tiebreakers: list[str], capacity: int, steps_per_item: float
) -> dict[str, np.ndarray]:
    """Return each item's ``bin`` and ``offset``, and the lower ``bound`` on the bin count."""
    bins, lower_bound = solve_bin_packing(
        items["length"].to_pylist(), capacity, steps_per_item * len(items)
    )
    slot_lengths = np.concatenate(bins)
    counts = np.array([len(bin_items) for bin_items in bins])
    bin_ids = np.repeat(np.arange(len(bins)), counts)
    global_offsets = offsets_from_counts(slot_lengths)
    offsets = global_offsets[:-1] - global_offsets[offsets_from_counts(counts)[bin_ids]]
    by_length = pc.sort_indices(
        items, [(name, "ascending") for name in ("length", *tiebreakers)]
    )
    item_to_slot = np.empty(len(items), np.int64)
    item_to_slot[by_length.to_numpy()] = np.argsort(slot_lengths, kind="stable")
    lower_bounds = np.full(len(items), lower_bound)
    return {
        "bin": bin_ids[item_to_slot],
        "offset": offsets[item_to_slot],
        "bound": lower_bounds,
    }


def _merge_tails(
    packed: DataFrame, capacity: int, num_batches: int, steps_per_item: float
) -> DataFrame:
    """Bin-pack the least-filled sequences of all batches together, treating each as one item."""

    def pack_tails(tails: pa.Table) -> pa.Table:
        placements = _assign_bins(tails, ["sequence_id"], capacity, steps_per_item)
        ids = tails["sequence_id"]
        target_ids = np.sort(ids.to_numpy())[placements["bin"]]
        return pa.table(
            {"sequence_id": ids, "host": target_ids, "shift": placements["offset"]}
        )

    tails = (
        packed.filter("is_tail")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"))
    )
    batched_tails = tails.withColumn(
        "batch", F.pmod(F.xxhash64("sequence_id"), F.lit(num_batches))
    )
    remapping = batched_tails.groupBy("batch").applyInArrow(
        pack_tails, "sequence_id long, host long, shift long"
    )
    updated_columns = {
        "sequence_id": F.coalesce("host", "sequence_id"),
        "offset": F.col("offset") + F.zeroifnull("shift"),
    }
    merged = unique_key_join(
        packed, materialise(remapping), "sequence_id", "left"
    ).withColumns(updated_columns)
    return merged.select(*packed.columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    content: Column | str = "ids",
    batch_pieces: int = 8_000,
    steps_per_piece: float = 40,
) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` in it.

    Pieces are hashed into batches of about ``batch_pieces``, each a representative sample of the
    lengths, and every batch is packed by bin completion (see ``solve_bin_packing``). Offsets are
    contiguous from 0, and pieces of equal length are placed in id order. Each piece carries its
    ``ids``, or the ``content`` derived from them, through a single shuffle. Finally, the
    least-filled sequences of all batches are packed together.

    Each piece also records its ``batch``, the proven lower bound on that batch's sequence count
    (``batch_bound``), and whether the packing met the bound (``optimal``). An infinite
    ``steps_per_piece`` guarantees optimality, but the search may then take exponential time.

    Every row is packed exactly once and in full, including duplicates, rows with null ids, and
    null or empty texts, which are one token long. Other columns are ignored. Empty input gives
    empty output.
    """
    docs = ensure_file_backed(docs.select("doc_id", "text"))
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    num_batches = max(
        1,
        math.ceil(
            (num_rows + total_bytes / _BYTES_PER_TOKEN / capacity) / batch_pieces
        ),
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, end_id, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", content)
    columns = pieces.columns

    def pack_batch(key: tuple, batch: pa.Table) -> pa.Table:
        placements = _assign_bins(batch, ["doc_id", "piece"], capacity, steps_per_piece)
        bin_loads = np.bincount(placements["bin"], batch["length"])
        new_columns = {
            "sequence_id": placements["bin"] * num_batches + key[0].as_py(),
            "offset": placements["offset"],
            "batch": batch["batch"],
            "batch_bound": placements["bound"],
            "optimal": placements["bound"] == len(bin_loads),
            "is_tail": placements["bin"] == bin_loads.argmin(),
        }
        return pa.table({name: batch[name] for name in columns} | new_columns)

    # A content hash would put all duplicates in one batch, so hash the row's file position instead.
    batch_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_batches))
    schema = StructType([*pieces.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    packed = (
        pieces.withColumn("batch", batch_id)
        .groupBy("batch")
        .applyInArrow(pack_batch, schema)
    )
    if num_batches > 1:
        num_tail_batches = math.ceil(num_batches / batch_pieces)
        packed = _merge_tails(
            materialise(packed), capacity, num_tail_batches, steps_per_piece
        )
    return packed.drop("is_tail")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, the ``doc_ids`` and the ``offsets`` per ``sequence_id``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": F.col("parts.doc_id"),
        "offsets": F.col("parts.offset"),
    }
    return packed.groupBy("sequence_id").agg(parts).withColumns(columns).drop("parts")
