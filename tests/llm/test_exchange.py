from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rowtide.llm import exchange
from rowtide.llm.exchange import Exchange
from rowtide.llm.words import distinct_hashes


@pytest.mark.parametrize(
    ("size", "below"), [(0, 1), (1, 1), (256, 40), (5000, 1 << 20), (5000, 1 << 64)]
)
def test_distinct_hashes_distinguishes_low_bit_differences(size, below):
    hashes = np.tile(np.random.default_rng(size).integers(0, below, size, np.uint64), 2)
    assert all(
        map(
            np.array_equal,
            distinct_hashes(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


@pytest.mark.parametrize(
    ("shards", "levels"), [(1, 1), (4096, 1), (4097, 2), (15_000_000, 2), (10**9, 3)]
)
def test_exchange_width_respects_fan_out_limit(shards, levels):
    plan = Exchange.between(2 * shards, shards)
    assert plan.levels == levels and plan.width <= exchange.FAN_OUT
    assert shards <= plan.width**levels < 1.1 * shards


@pytest.mark.parametrize(("fan_out", "levels"), [(64, 1), (3, 3)])
def test_each_sender_receives_global_counts_for_its_keys(spark, fan_out, levels):
    rng = np.random.default_rng(fan_out)
    key_pool = np.append(
        rng.integers(0, 1 << 64, 300, np.uint64),
        np.array([0, (1 << 64) - 1], np.uint64),
    )
    # The first sender has no keys; every other sender includes the maximum key.
    keys = [
        np.unique(np.append(rng.choice(key_pool, 9 * n), key_pool[-1:][:n]))
        for n in range(20)
    ]
    counts = [rng.integers(0, 3, len(sender_keys)) for sender_keys in keys]
    totals = Counter()
    for sender_keys, sender_counts in zip(keys, counts, strict=True):
        totals.update(
            dict(zip(sender_keys.tolist(), sender_counts.tolist(), strict=True))
        )

    plan = Exchange.between(len(keys), 27, fan_out)
    assert plan.levels == levels
    count_matrices = [
        np.array([sender_counts, 3 * sender_counts]) for sender_counts in counts
    ]
    requests = pa.concat_tables(
        exchange.build_requests(n, keys[n], count_matrices[n], plan.width)
        for n in range(len(keys))
    )
    responses = plan.answer(spark.createDataFrame(requests)).toArrow()
    leader_keys = []
    for sender, sender_keys in enumerate(keys):
        sender_responses = responses.filter(pc.equal(responses["sender"], sender))
        assert exchange.get_response_counts(sender_responses).tolist() == [
            totals[key] for key in sender_keys.tolist()
        ]
        assert exchange.get_response_counts(sender_responses, 1).tolist() == [
            3 * totals[key] for key in sender_keys.tolist()
        ]
        leader_keys += sender_keys[exchange.get_leader_mask(sender_responses)].tolist()
    assert sorted(leader_keys) == sorted(+totals)
    assert [pc.sum(responses[name]).as_py() for name in ("once", "twice")] == [
        [*totals.values()].count(n) for n in (1, 2)
    ]
    assert pc.sum(responses["occurrences"]).as_py() == totals.total()
    assert pc.sum(responses["kinds"]).as_py() == len(+totals)
