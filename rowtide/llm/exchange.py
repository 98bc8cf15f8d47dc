"""Aggregate counts by key across a corpus and return to each sender the global sums for its keys.

Keys are 64-bit hashes, range-partitioned into shards. A sender packs all its keys for one shard into
a single row. With very many shards, such rows would hold one key each and every shard would receive
a row from every sender. To avoid this, a sender partitions its keys at most ``FAN_OUT`` ways:
intermediate aggregators (hubs) merge the requests of several senders, repartition them more finely,
and relay the responses back. At any scale a task therefore holds about as many keys as one sender
or one shard, and a hot key costs it only one entry per request.

A key may have several counters, the first being its occurrence count. Exactly one of the senders that
hold a key is elected its leader, so that senders can count distinct keys without double counting.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import distinct_hashes
from rowtide.sources.scratch import materialize

FAN_OUT = 4096
REQUEST_SCHEMA = "sender bigint, shard bigint, steps binary, tallies array<binary>"
# Summed over all responses: total occurrences, distinct keys that occur, and keys that occur exactly once and twice.
TOTAL_COLUMNS = ("occurrences", "kinds", "once", "twice")
RESPONSE_SCHEMA = (
    "sender bigint, shard bigint, sums array<binary>, leads binary, "
    + ", ".join(f"{n} bigint" for n in TOTAL_COLUMNS)
)


def pack(values: np.ndarray) -> bytes:
    """Split unsigned integers into byte planes and compress them, omitting high-order planes that are all zero."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return (
        len(values).to_bytes(4, "little")
        + bytes([width])
        + pa.compress(planes.tobytes(), "zstd", asbytes=True)
    )


def unpack(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_py()
    size = int.from_bytes(data[:4], "little")
    width = data[4]
    planes = np.frombuffer(pa.decompress(data[5:], width * size, "zstd"), np.uint8)
    values = np.zeros(size, "<u8")
    for byte_index, plane in enumerate(planes.reshape(width, size)):
        values.view(np.uint8)[byte_index::8] = plane
    return values


def _pack_counts(counts: np.ndarray, selections: list) -> pa.Array:
    packed = (
        [pack(counter[selection]) for counter in np.atleast_2d(counts)]
        for selection in selections
    )
    return pa.array(packed, pa.list_(pa.binary()))


def build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build one ``REQUEST_SCHEMA`` row for each shard that owns any of the ``keys``.

    ``keys`` must be distinct and sorted ascending. ``counts`` holds one value per key, or one such row per counter.
    """
    shard_ids, starts = np.unique(
        (keys >> 32) * np.uint64(num_shards) >> 32, return_index=True
    )
    shard_slices = list(map(slice, starts, [*starts[1:], None]))
    return pa.table(
        {
            "sender": np.full(len(shard_slices), sender, np.int64),
            "shard": shard_ids.astype(np.int64),
            "steps": pa.array(
                (
                    pack(np.diff(keys[shard_slice], prepend=np.uint64(0)))
                    for shard_slice in shard_slices
                ),
                pa.binary(),
            ),
            "tallies": _pack_counts(counts, shard_slices),
        }
    )


def get_response_counts(answers: pa.Table, counter_index: int = 0) -> np.ndarray:
    """Return the global sums of one counter from a sender's responses, in key order."""
    return np.concatenate(
        [
            np.empty(0, np.uint64),
            *(unpack(sums[counter_index]) for sums in answers.sort_by("shard")["sums"]),
        ]
    )


def get_leader_mask(answers: pa.Table) -> np.ndarray:
    """Return a mask over a sender's keys, True where the key occurs and this sender is its leader."""
    return np.concatenate(
        [
            np.empty(0, bool),
            *(unpack(flags) > 0 for flags in answers.sort_by("shard")["leads"]),
        ]
    )


def _merge_requests(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the requests' distinct keys, their summed counts, and each request's indices into those keys."""
    keys = [np.cumsum(unpack(deltas)) for deltas in asked["steps"]]
    distinct_keys, inverse = distinct_hashes(np.concatenate(keys))
    counters = zip(*(packed.values for packed in asked["tallies"]), strict=True)
    sums = np.array(
        [
            np.bincount(inverse, np.concatenate(list(map(unpack, counter))))
            for counter in counters
        ],
        np.int64,
    )
    return distinct_keys, sums, np.split(inverse, np.cumsum(list(map(len, keys)))[:-1])


def _build_responses(
    asked: pa.Table,
    sums: np.ndarray,
    needs_leader: np.ndarray,
    key_indices: list[np.ndarray],
    totals: list,
) -> pa.Table:
    """Build one response per request. A key's leader is its highest sender id, so task retries are deterministic."""
    senders = asked["sender"].to_numpy()
    leaders = np.empty(len(needs_leader), np.int32)
    for request_index in np.argsort(senders):
        leaders[key_indices[request_index]] = request_index
    leaders[~needs_leader] = -1
    leader_masks = pa.array(
        (
            pack(leaders[indices] == request_index)
            for request_index, indices in enumerate(key_indices)
        ),
        pa.binary(),
    )
    is_first = np.arange(len(key_indices)) == 0
    total_columns = {
        name: is_first * np.int64(total)
        for name, total in zip(TOTAL_COLUMNS, totals, strict=True)
    }
    packed_columns = {"sums": _pack_counts(sums, key_indices), "leads": leader_masks}
    return pa.table(
        {
            "sender": asked["sender"],
            "shard": asked["shard"],
            **packed_columns,
            **total_columns,
        }
    )


def _aggregate_requests(asked: pa.Table) -> pa.Table:
    _, sums, key_indices = _merge_requests(asked)
    counts = sums[0]
    return _build_responses(
        asked,
        sums,
        counts > 0,
        key_indices,
        [counts.sum(), *map(np.count_nonzero, (counts, counts == 1, counts == 2))],
    )


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    _, local_sums, key_indices = _merge_requests(asked)
    sums = np.array(
        [
            get_response_counts(answers, counter_index)
            for counter_index in range(len(local_sums))
        ]
    )
    return _build_responses(
        asked,
        sums,
        get_leader_mask(answers),
        key_indices,
        [answers[name].to_numpy().sum() for name in TOTAL_COLUMNS],
    )


@dataclass(frozen=True)
class Exchange:
    """A multi-level shuffle that partitions requests ``width`` ways at each of ``levels`` levels, starting at the ``senders``."""

    senders: int
    width: int
    levels: int

    @classmethod
    def between(
        cls, num_senders: int, num_shards: int, fan_out: int = FAN_OUT
    ) -> "Exchange":
        """Create the exchange with the fewest levels that reaches at least ``num_shards`` shards."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        levels = 1
        while fan_out**levels < num_shards:
            levels += 1
        return cls(
            num_senders, min(math.ceil(num_shards ** (1 / levels)), fan_out), levels
        )

    def answer(self, asked: DataFrame, level: int = 1) -> DataFrame:
        """Return one ``RESPONSE_SCHEMA`` row per request. Senders must call ``build_requests`` with ``width`` shards."""
        if level == self.levels:
            return asked.groupBy("shard").applyInArrow(
                _aggregate_requests, RESPONSE_SCHEMA
            )
        num_hubs = self.senders // self.width**level + 1
        next_num_shards = self.width ** (level + 1)

        def relay_requests(hub_requests: pa.Table) -> pa.Table:
            keys, sums, _ = _merge_requests(hub_requests)
            return build_requests(
                hub_requests["hub"][0].as_py(), keys, sums, next_num_shards
            )

        requests_df = materialize(
            asked.withColumn("hub", F.pmod(F.xxhash64("sender"), F.lit(num_hubs)))
        )
        grouped_requests = requests_df.groupBy("hub", "shard")
        responses_df = self.answer(
            grouped_requests.applyInArrow(relay_requests, REQUEST_SCHEMA), level + 1
        )
        with_parent_shard_df = responses_df.withColumn(
            "coarser", F.call_function("div", F.col("shard"), F.lit(self.width))
        )
        return grouped_requests.cogroup(
            with_parent_shard_df.groupBy("sender", "coarser")
        ).applyInArrow(_relay_responses, RESPONSE_SCHEMA)
