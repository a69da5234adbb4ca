"""Tests for block serialisation and multi-hop routing to buckets."""

from collections import Counter

import numpy as np
import pytest

from dawnchorus.llm import exchange


@pytest.mark.parametrize(
    "values", [[], [61], [5, 5, 5], [5, 6, 5], [2**63 - 1, -(2**63), 0]]
)
def test_column_encoding_round_trips(values):
    ((column,),) = exchange._decode_messages(
        exchange._build_messages([0], [[np.array(values, np.int64)]])
    )
    assert column.tolist() == values


def test_routing_limits_fan_out_and_balances_bucket_load():
    layout = exchange._BucketLayout(radix=16, digits=2)
    rng = np.random.default_rng(0)
    chunk_ids = np.array(
        [task_id << 20 | index for task_id in range(100) for index in range(8)]
    )
    bucket_loads = Counter()
    for source_bucket in layout.owning(chunk_ids):
        target_buckets = layout.owning(rng.integers(-(2**63), 2**63, 500))
        messages = layout.onwards(16, source_bucket, target_buckets)
        assert len(messages) <= 16
        for address, (forwarded_targets,) in zip(
            messages["address"].to_pylist(), exchange._decode_messages(messages)
        ):
            assert set(forwarded_targets // 16) == {address // 16}
            bucket_loads[address] += len(forwarded_targets)
    assert (
        len(bucket_loads) == 256
        and max(bucket_loads.values()) < 1.5 * bucket_loads.total() / 256
    )
