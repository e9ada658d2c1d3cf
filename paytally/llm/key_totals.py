"""Aggregate counts by key across a corpus and send each block the global totals for its keys.

A block sends its sorted, distinct 64-bit keys, split into one message per shard. Each shard sums
the counts it receives and replies with just the totals in the same order, so keys are shuffled in
one direction only. Even a hot key is sent only once per block. Nearly all counts fit in one byte;
the rest go in a separate overflow column.

Totals can also be persisted, as one message per shard, to serve lookups from later blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from paytally.llm.corpus import stage
from paytally.llm.words import sort_hashes

_BASE_MESSAGE_SCHEMA = "block long, topic int, shard int, small binary, large binary"
MESSAGE_SCHEMA = f"{_BASE_MESSAGE_SCHEMA}, keys binary"

_OVERFLOW_MARKER = 255
# Sentinel block ID for messages that hold aggregated totals.
_NO_BLOCK = -1


class Totals(NamedTuple):
    counts: np.ndarray

    owned: np.ndarray
    """For each key with a positive count, this is true in exactly one block."""


def build_count_messages(
    block_id: int,
    topic: int,
    keys: np.ndarray,
    counts: np.ndarray,
    shards: int,
    key_bytes: int = 8,
) -> pa.Table:
    """Build a block's `MESSAGE_SCHEMA` rows from its sorted, uniformly distributed `keys`.

    A key's high bits select its shard, and its low `key_bytes` identify it within that shard.
    Each topic is aggregated separately.
    """
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=np.int32(-1)))
    bounds = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(starts), block_id, np.int64),
            "topic": np.full(len(starts), topic, np.int32),
            "shard": shard_ids[starts],
            **_pack_counts(counts, bounds),
            "keys": _split_to_binary(_low_bytes(keys, key_bytes).copy(), bounds),
        }
    )


def reply_with_totals(messages: DataFrame, shards: int, at_least: int = 0) -> DataFrame:
    """Return one materialized reply per message, with totals below `at_least` set to 0.

    The `positive` column counts the distinct keys with a positive total in that topic and `shard`.
    """
    return stage(_build_replies(messages, shards, at_least))


def aggregate_totals(messages: DataFrame, shards: int, at_least: int = 1) -> DataFrame:
    """Return one message per topic and shard with totals >= `at_least`, which must be positive."""

    def sum_shard(received: pa.Table) -> pa.Table:
        keys, counts, order, starts = _group_by_key(received)
        totals = np.add.reduceat(counts[order], starts)
        frequent_indices = np.flatnonzero(totals >= at_least)
        bounds = np.array([0, len(frequent_indices)])
        return pa.table(
            {
                "block": [_NO_BLOCK],
                **{name: received[name][:1] for name in ("topic", "shard")},
                **_pack_counts(totals[frequent_indices], bounds),
                "keys": _split_to_binary(keys[order[starts[frequent_indices]]], bounds),
            }
        )

    return (
        _group_by_shard(messages, shards)
        .applyInArrow(sum_shard, MESSAGE_SCHEMA)
        .filter("length(small) > 0")
    )


def look_up(
    messages: DataFrame, totals: DataFrame, shards: int, replicas: int = 1
) -> DataFrame:
    """Like `reply_with_totals`, but serve zero-count messages from `aggregate_totals` output.

    Requests are salted by block across `replicas` of each shard, so a few shards can serve many
    blocks.
    """
    requests = messages.withColumn(
        "shard", expr(f"shard * {replicas} + pmod(hash(block), {replicas})")
    )
    replicated_totals = totals.withColumn(
        "shard",
        expr(f"explode(sequence(shard * {replicas}, (shard + 1) * {replicas} - 1))"),
    )
    replies = _build_replies(
        requests.unionByName(replicated_totals), shards * replicas, at_least=0
    )
    return stage(replies.filter(col("block") != _NO_BLOCK))


def count_keys(totals: DataFrame) -> int:
    """Return the number of keys in the output of `aggregate_totals`."""
    return totals.agg(expr("nvl(sum(length(small)), 0)")).first()[0]


def unpack_totals(replies: pa.Table, topic: int) -> Totals:
    """Decode all replies to one block into the total for each key it sent for `topic`."""
    topic_rows = replies.filter(pc.equal(replies["topic"], topic)).select(
        ["shard", "small", "large"]
    )
    encoded = _unpack_counts(topic_rows.sort_by("shard"))
    return Totals(encoded >> 1, (encoded.astype(np.uint8) & 1).view(bool))


def _build_replies(messages: DataFrame, shards: int, at_least: int) -> DataFrame:
    def reply(received: pa.Table) -> pa.Table:
        keys, counts, order, starts = _group_by_key(received)
        totals = np.add.reduceat(counts[order], starts)
        totals[totals < at_least] = 0
        # The lowest bit of each encoded total flags the block that owns the key.
        counts[order] = np.repeat(2 * totals, np.diff(starts, append=len(keys)))
        counts[order[starts[totals > 0]]] += 1
        bounds = np.append(0, np.cumsum(pc.binary_length(received["small"])))
        return pa.table(
            {
                **{name: received[name] for name in ("block", "topic", "shard")},
                **_pack_counts(counts, bounds),
                "positive": np.full(len(received), np.count_nonzero(totals)),
            }
        )

    return _group_by_shard(messages, shards).applyInArrow(
        reply, f"{_BASE_MESSAGE_SCHEMA}, positive long"
    )


def _group_by_shard(messages: DataFrame, shards: int) -> GroupedData:
    return messages.repartitionById(shards, "shard").groupBy("shard", "topic")


def _group_by_key(
    received: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's keys and counts as sent, their sort order, and each key's offset in it."""
    counts = _unpack_counts(received)
    key_buffer = _concat_binary(received["keys"])
    keys = np.frombuffer(key_buffer, f"V{len(key_buffer) // len(counts)}")
    hashes = np.zeros(len(counts), "<u8")
    _low_bytes(hashes, keys.itemsize)[:] = keys
    order, is_first = sort_hashes(
        np.left_shift(hashes, 64 - 8 * keys.itemsize, out=hashes)
    )
    return keys, counts, order, np.flatnonzero(is_first)


def _low_bytes(keys: np.ndarray, num_bytes: int) -> np.ndarray:
    return keys.view({"names": ["low"], "formats": [f"V{num_bytes}"], "itemsize": 8})[
        "low"
    ]


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    overflow = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": _split_to_binary(
            counts.clip(max=_OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large": _split_to_binary(
            counts[overflow].astype("<i8"), np.searchsorted(overflow, bounds)
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = np.frombuffer(_concat_binary(messages["small"]), np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = np.frombuffer(
        _concat_binary(messages["large"]), "<i8"
    )
    return counts


def _split_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def _concat_binary(values: pa.ChunkedArray) -> pa.Buffer:
    as_list = pa.ListArray.from_arrays(
        [0, len(values)], values.cast(pa.binary()).combine_chunks()
    )
    return pc.binary_join(as_list, b"")[0].as_buffer()
