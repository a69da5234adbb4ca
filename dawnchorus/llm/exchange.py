"""A request/response shuffle that lets each text chunk look up corpus-wide data on its n-grams.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be many times larger
than the text. Instead, each chunk sends compressed blocks of requests to the buckets that own their
hashes, and any responses are routed back. Chunks pre-aggregate their n-grams to limit skew: even
one shared by a third of all documents adds only one entry per chunk to its bucket.

Partitioning a chunk across millions of buckets at once would again produce one row per n-gram, so
a large corpus is partitioned as in a radix sort, with one shuffle per digit of the bucket id.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.llm.corpus import use_small_batches
from dawnchorus.llm.words import iter_text_chunks, run_bounds
from dawnchorus.operators.sizing import shuffle_partitions

# Bytes of input text per bucket, which bounds the memory of the bucket's task.
BUCKET_BYTES = 6 << 20
# Maximum fan-out, in blocks, of one chunk or bucket. Two digits then cover 100 TB.
MOST_BLOCKS = 4_096
_MIN_BUCKET_BYTES = 64 << 10
_BUCKETS_PER_TASK = 4
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

Columns = Sequence[np.ndarray]
_MESSAGE_SCHEMA = "address bigint, note_of bigint, block array<binary>"
_CONSTANT_MARKER = b"="


def _encode_column(column: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode, byte-shuffle and compress integers, so small deltas take about one byte."""
    if len(column) and column[0] == column[-1] and (column == column[0]).all():
        return _CONSTANT_MARKER + np.array([len(column), column[0]], "<i8").tobytes()
    deltas = column.astype("<i8")
    deltas[1:] -= column[:-1]
    return compressor.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes())


def _decode_messages(messages: pa.Table) -> list[Columns]:
    decompressor = zstandard.ZstdDecompressor()

    def decode_column(frame: bytes) -> np.ndarray:
        if frame.startswith(_CONSTANT_MARKER):
            count, value = np.frombuffer(frame, "<i8", offset=len(_CONSTANT_MARKER))
            return np.broadcast_to(value, count)
        planes = np.frombuffer(decompressor.decompress(frame), np.uint8).reshape(8, -1)
        return planes.T.flatten().view("<i8").cumsum()

    return [
        [decode_column(frame) for frame in block.as_py()] for block in messages["block"]
    ]


def _build_messages(
    addresses, blocks: list[Columns], note_of: int | None = None
) -> pa.Table:
    compressor = zstandard.ZstdCompressor(1)
    encoded = [
        [_encode_column(column, compressor) for column in block] for block in blocks
    ]
    return pa.table(
        {
            "address": pa.array(addresses, pa.int64()),
            "note_of": pa.array([note_of] * len(blocks), pa.int64()),
            "block": pa.array(encoded, pa.list_(pa.binary())),
        }
    )


def _partition_by_address(addresses: np.ndarray, columns: Columns) -> pa.Table:
    """Build one message per distinct address, preserving the order of its entries."""
    distinct = pa.array(addresses).dictionary_encode()
    codes = distinct.indices.to_numpy().astype(
        np.min_scalar_type(len(distinct.dictionary))
    )
    order = np.argsort(codes, kind="stable")
    columns, spans = [column[order] for column in columns], pairwise(
        run_bounds(codes[order])
    )
    blocks = [[column[start:stop] for column in columns] for start, stop in spans]
    return _build_messages(distinct.dictionary, blocks)


def joined(blocks: list[Columns], num_columns: int) -> Columns:
    """Concatenate zero or more blocks into ``num_columns`` columns."""
    empty_block = [np.empty(0, np.int64)] * num_columns
    return [np.concatenate(parts) for parts in zip(empty_block, *blocks)]


@dataclass(frozen=True)
class _BucketLayout:
    """Routing between buckets whose ids have ``digits`` digits in base ``radix``.

    Each hop sends an entry to the bucket whose id combines the destination's digits from ``place``
    up with the current bucket's lower digits. The hop at place 1 reaches the destination.
    """

    radix: int
    digits: int

    @property
    def places(self) -> list[int]:
        return [self.radix**digit for digit in reversed(range(self.digits))]

    def owning(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER >> 24) % self.radix**self.digits

    def onwards(
        self, place: int, bucket_id: int, destinations: np.ndarray, *columns
    ) -> pa.Table:
        addresses = destinations - destinations % place + bucket_id % place
        return _partition_by_address(addresses, [destinations, *columns])

    def back(
        self, place: int, bucket_id: int, chunk_ids: np.ndarray, *columns
    ) -> pa.Table:
        if place == 1:
            return _partition_by_address(chunk_ids, columns)
        origins = self.owning(chunk_ids)
        return _partition_by_address(
            origins - origins % place + bucket_id % place, [chunk_ids, *columns]
        )


def _plan_buckets(texts: DataFrame) -> _BucketLayout:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    target_parallelism = _BUCKETS_PER_TASK * shuffle_partitions(texts.sparkSession)
    num_buckets = max(
        min(target_parallelism, total_bytes // _MIN_BUCKET_BYTES + 2),
        total_bytes / BUCKET_BYTES,
    )
    digits = math.ceil(math.log(num_buckets, MOST_BLOCKS))
    return _BucketLayout(math.ceil(num_buckets ** (1 / digits)), digits)


def _run_shuffle_round(
    messages: DataFrame, handler: Callable[..., pa.Table]
) -> DataFrame:
    """Group messages by address and route their entries with ``handler``."""

    def relay(incoming: pa.Table) -> pa.Table:
        is_state = pc.is_valid(incoming["note_of"])
        state = incoming.filter(is_state)
        blocks = _decode_messages(incoming.filter(pc.invert(is_state)))
        if not blocks:
            return state
        columns = joined(blocks, len(blocks[0]))
        blocks.clear()
        outgoing = handler(incoming["address"][0].as_py(), *columns)
        return pa.concat_tables([state, outgoing.cast(state.schema)])

    return messages.groupBy("address").applyInArrow(relay, _MESSAGE_SCHEMA)


def run_exchange(
    texts: DataFrame,
    build_requests: Callable[[pa.RecordBatch], tuple[np.ndarray, Columns, Columns]],
    handle_requests: Callable[..., tuple[np.ndarray, Columns]],
    build_result: Callable[[int, Columns, list[Columns]], pa.Table],
    schema: str,
) -> DataFrame:
    """Run an exchange over ``texts``, which must be file-backed so retries produce the same chunks.

    ``build_requests(chunk)`` returns a hash per request that selects its bucket, the integer
    request columns, and state to retain for the chunk. ``handle_requests(*columns)`` receives all
    requests in a bucket and returns a mask of those it responds to and the response columns.
    ``build_result(chunk_id, state, response_blocks)`` returns the chunk's output rows; the chunk
    id is unique and below 2^44.
    """
    use_small_batches(texts.sparkSession)
    layout = _plan_buckets(texts)
    top_place, *lower_places = layout.places

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            iter_text_chunks(batches), TaskContext.get().partitionId() << 20
        ):
            hashes, requests, state = build_requests(chunk)
            (origin,), chunk_ids = layout.owning(np.array([chunk_id])), np.full(
                len(hashes), chunk_id
            )
            outgoing = layout.onwards(
                top_place, origin, layout.owning(hashes), chunk_ids, *requests
            )
            yield from outgoing.to_batches()
            yield from _build_messages([origin], [state], note_of=chunk_id).to_batches()

    def respond(
        bucket_id: int, _: np.ndarray, chunk_ids: np.ndarray, *requests: np.ndarray
    ) -> pa.Table:
        has_response, responses = handle_requests(*requests)
        return layout.back(
            top_place,
            bucket_id,
            *(column[has_response] for column in (chunk_ids, *responses)),
        )

    def gather_responses(key: tuple, messages: pa.Table) -> pa.Table:
        state, *responses = _decode_messages(messages.sort_by("note_of"))
        return build_result(key[0].as_py(), state, responses)

    request_hops = [partial(layout.onwards, place) for place in lower_places]
    response_hops = [partial(layout.back, place) for place in lower_places]
    messages = texts.mapInArrow(send_requests, _MESSAGE_SCHEMA)
    for handler in [*request_hops, respond, *response_hops]:
        messages = _run_shuffle_round(messages, handler)
    delivered = messages.withColumn("address", F.coalesce("note_of", "address"))
    return delivered.groupBy("address").applyInArrow(gather_responses, schema)
