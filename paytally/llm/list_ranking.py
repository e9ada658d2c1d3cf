"""Distributed linked-list ranking, and prefix sums ordered by position.

Ranking uses list contraction: each task merges its consecutive elements into segments, which form
a shorter list. The first round partitions by the caller's locality hint. Later rounds partition
each segment by the lower of its two endpoint hashes, which co-locates a third of all adjacent
pairs regardless of the list's layout. The total work across rounds is therefore linear. Once a
single segment remains, positions are propagated back through the rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import Column, expr, lit, nvl

from paytally.llm.corpus import stage
from paytally.llm.words import chunk_by_size, find_sorted
from paytally.operators.ordering import dense_block

SEGMENTS_PER_CHUNK = 50_000

_NONE = -1
_CONTRACTED_SCHEMA = "id long, head long, offset long, next long, length long"
_OPERATORS = {"sum": "+", "bit_xor": "^"}


def rank_list(elements: DataFrame) -> DataFrame:
    """Return the zero-based `position` of each `id` in a linked list.

    Every element has a unique, non-negative `id` and a `next` pointer, which is null for the last.
    `near` is a locality hint: the more adjacent elements have close values, the fewer rounds are
    needed. Raises ValueError if the elements do not form a single list.
    """
    segments = elements.selectExpr(
        "id", f"nvl(next, {_NONE}) AS next", "1L AS length", "near", "0L AS meeting"
    )
    rounds, num_groups = [], None
    while True:
        rounds.append(
            stage(
                segments.repartitionByRange("near")
                .sortWithinPartitions("near", "meeting")
                .select("id", "next", "length")
                .mapInArrow(_contract, _CONTRACTED_SCHEMA)
            )
        )
        segments = rounds[-1].filter("id = head")
        if (num_segments := segments.count()) <= 1:
            break
        if num_groups == 1:
            raise ValueError(f"the elements form {num_segments} lists, not one")
        num_groups = math.ceil(num_segments / SEGMENTS_PER_CHUNK)
        endpoint_hash = (
            f"least(xxhash64({len(rounds)}, id), xxhash64({len(rounds)}, next))"
        )
        segments = segments.selectExpr(
            "*",
            f"{endpoint_hash} AS meeting",
            f"pmod({endpoint_hash}, {num_groups}) AS near",
        )
    positions = rounds.pop().selectExpr("id", "offset AS position")
    for round_df in reversed(rounds):
        starts = positions.toDF("head", "start")
        positions = round_df.join(starts, "head").selectExpr(
            "id", "start + offset AS position"
        )
    return positions


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    agg_func: str = "sum",
) -> DataFrame:
    """Add `<column>_before`: the `sum` or `bit_xor` over the group's preceding rows, or 0 if none.

    `position_col` must number each group's rows consecutively. Rows are pre-aggregated in blocks,
    so the task that handles a whole group processes only one row per block.
    """

    def prefix_agg(name: str, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return nvl(expr(f"{agg_func}({name})").over(preceding), lit(0))

    df = df.withColumn("_block", dense_block(position_col))
    group_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    block_offsets = (
        df.groupBy(*keys, "_block")
        .agg(*(expr(f"{agg_func}({name}) AS {name}") for name in columns))
        .select(
            *keys,
            "_block",
            *(prefix_agg(name, group_window).alias(f"_{name}") for name in columns),
        )
    )
    combine_sql = f"{{0}}_before {_OPERATORS[agg_func]} _{{0}}"
    return (
        df.join(block_offsets, [*keys, "_block"])
        .withColumns(
            {f"{name}_before": prefix_agg(name, block_window) for name in columns}
        )
        .withColumns(
            {f"{name}_before": expr(combine_sql.format(name)) for name in columns}
        )
        .drop("_block", *(f"_{name}" for name in columns))
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each segment with the `head` of its chain within the chunk and its `offset` from it.

    Head rows also get the chain's total `length` and its `next` pointer.
    """
    slices = (
        batch[start : start + SEGMENTS_PER_CHUNK]
        for batch in batches
        for start in range(0, len(batch), SEGMENTS_PER_CHUNK)
    )
    for chunk in chunk_by_size(slices, len, SEGMENTS_PER_CHUNK):
        ids, next_ids, lengths = (
            c.to_numpy() for c in pa.concat_batches(chunk).sort_by("id").columns
        )
        has_next, successors = find_sorted(ids, next_ids)
        heads = np.arange(len(ids))
        offsets = np.zeros(len(ids), np.int64)
        heads[successors], offsets[successors] = (
            np.flatnonzero(has_next),
            lengths[has_next],
        )
        for _ in range(len(ids).bit_length()):
            offsets = offsets + offsets[heads]
            heads = heads[heads]
        if offsets[heads].any():
            raise ValueError("the elements form a ring, not a list")
        chain_heads = heads[~has_next]
        chain_next = np.full(len(ids), _NONE)
        chain_len = np.zeros(len(ids), np.int64)
        chain_next[chain_heads], chain_len[chain_heads] = (
            next_ids[~has_next],
            (offsets + lengths)[~has_next],
        )
        yield pa.record_batch(
            {
                "id": ids,
                "head": ids[heads],
                "offset": offsets,
                "next": chain_next,
                "length": chain_len,
            }
        )
