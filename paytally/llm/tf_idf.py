"""TF-IDF vectors over word shingles, with document frequencies from the whole corpus.

A shingle's weight is count * (1 + ln(1 / share)), where share is the fraction of documents that
contain it, floored at `rare_share`. Without that floor, the shingles that near duplicates share
would weigh less than the ones that differ, just because duplication raises their frequency.

So only common shingles need a document frequency. They are found without shuffling the others
(Park, Chen and Yu, SIGMOD 1995): the first pass counts documents per hash bucket, and the second
computes exact counts for the shingles in buckets frequent enough to contain a common one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from paytally.llm.corpus import map_texts, stage
from paytally.llm.words import find_sorted, hash_words, split_batches
from paytally.operators.joins import lookup

BUCKET_BITS = 22
# Each common shingle takes 16 bytes. Above this limit, use a join instead of a broadcast.
MAX_BROADCAST_SHINGLES = 2_000_000

# Pre-aggregate counters in groups of this many tasks, so the reducer count scales with the input.
TASKS_PER_SUM = 256

_BUCKET_RANGES = 64


class Vector(NamedTuple):
    """A sparse vector of sorted distinct shingle hashes, with integer weights for exact sums."""

    shingles: np.ndarray
    weights: np.ndarray

    def pack(self) -> tuple[bytes, bytes]:
        return self.shingles.tobytes(), self.weights.tobytes()

    @classmethod
    def unpack(cls, shingles: bytes, weights: bytes) -> Vector:
        return cls(
            np.frombuffer(shingles, np.int64), np.frombuffer(weights, np.float32)
        )


class TfIdf:
    """TF-IDF shingle weights fitted on a corpus with non-null `doc_id` and `text` columns.

    Words are split on ASCII whitespace and lowercased. A text with fewer than `shingle_words`
    words, including an empty one, counts as a single shingle.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, rare_share: float = 0.001
    ):
        self._shingle_words = shingle_words
        self._documents = docs.count()
        self._floor = max(rare_share * self._documents, 1)
        self.common = stage(_find_common_shingles(docs, shingle_words, self._floor))
        self._sent = None
        if self.common.count() <= MAX_BROADCAST_SHINGLES:
            table = self.common.toArrow().sort_by("shingle")
            self._sent = docs.sparkSession.sparkContext.broadcast(
                [column.to_numpy() for column in table.columns]
            )

    def describe(
        self, docs: DataFrame, func: Callable[[Vector], tuple], ddl: str
    ) -> DataFrame:
        """Apply `func` to each document's vector and return `doc_id` plus the columns in `ddl`."""
        width, common_bc = self._shingle_words, self._sent
        n_docs = self._documents
        min_doc_freq = self._floor

        def transform_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            doc_ids = batch["doc_id"].to_pylist()
            for i, (shingles, counts) in enumerate(_shingle_counts(batch, width)):
                common, common_freqs = (
                    common_bc.value if common_bc else _joined_frequencies(batch, i)
                )
                found, positions = find_sorted(common, shingles)
                doc_freqs = np.full(len(shingles), float(min_doc_freq))
                doc_freqs[found] = common_freqs[positions]
                weights = counts * np.rint(1024 * (1 + np.log(n_docs / doc_freqs)))
                yield doc_ids[i], *func(Vector(shingles, weights.astype(np.float32)))

        return map_texts(
            docs if common_bc else self._with_common(docs),
            transform_batch,
            f"doc_id long, {ddl}",
        )

    def _with_common(self, docs: DataFrame) -> DataFrame:
        width = self._shingle_words
        shingles = map_texts(
            docs,
            lambda batch: zip(
                batch["doc_id"].to_pylist(), _distinct_shingles(batch, width)
            ),
            "doc_id long, shingles array<long>",
        ).selectExpr("doc_id", "explode(shingles) AS shingle")
        common_by_doc = (
            lookup(shingles, self.common, ["shingle"], "inner")
            .groupBy("doc_id")
            .agg(expr("sort_array(collect_set(struct(shingle, documents))) AS common"))
        )
        return docs.join(common_by_doc, "doc_id", "left")


def _joined_frequencies(batch: pa.RecordBatch, row_index: int) -> list[np.ndarray]:
    return [
        field.to_numpy()
        for field in batch["common"].slice(row_index, 1).flatten().flatten()
    ]


def _find_common_shingles(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each `shingle` whose document frequency, `documents`, exceeds `threshold`."""
    is_frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _flag_frequent_buckets(docs, width, threshold)
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = np.concatenate(list(_distinct_shingles(batch, width)))
            value_counts = np.unique(
                shingles[is_frequent_bc.value[_hash_bucket(shingles)]],
                return_counts=True,
            )
            yield pa.record_batch(list(value_counts), names=["shingle", "documents"])

    return (
        docs.select("text")
        .mapInArrow(count_shingles, "shingle long, documents long")
        .groupBy("shingle")
        .agg(expr("sum(documents) AS documents"))
        .filter(F.col("documents") > threshold)
    )


def _flag_frequent_buckets(docs: DataFrame, width: int, threshold: float) -> np.ndarray:
    """Return a mask of the hash buckets where more than `threshold` documents have a shingle."""

    def count_docs_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in split_batches(batches):
            for shingles in _shingles(batch, width):
                counts[_hash_bucket(shingles)] += 1
        for range_id, buckets in enumerate(np.split(counts, _BUCKET_RANGES)):
            if buckets.any():
                yield pack(
                    TaskContext.get().partitionId() // TASKS_PER_SUM, range_id, buckets
                )

    def pack(group: int, range_id: int, buckets: np.ndarray) -> pa.RecordBatch:
        downcast = buckets.astype(np.min_scalar_type(buckets.max()))
        return pa.record_batch(
            {"group": [group], "part": [range_id], "cells": [downcast.tobytes()]}
        )

    def sum_counters(
        counters: DataFrame, finalize: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            size = (1 << BUCKET_BITS) // _BUCKET_RANGES
            totals = defaultdict(lambda: np.zeros(size, np.uint64))
            for batch in batches:
                for group, range_id, buckets in zip(
                    *(col.to_pylist() for col in batch.columns)
                ):
                    totals[group, range_id] += np.frombuffer(
                        buckets, f"u{len(buckets) // size}"
                    )
            return (pack(*key, finalize(total)) for key, total in totals.items())

        return counters.repartition("group", "part").mapInArrow(sum_partition, ddl)

    ddl = "group long, part long, cells binary"
    partial_sums = sum_counters(
        docs.select("text").mapInArrow(count_docs_per_bucket, ddl), lambda total: total
    )
    flags = sum_counters(
        partial_sums.withColumn("group", lit(0)), lambda total: total > threshold
    )
    is_frequent = np.zeros(1 << BUCKET_BITS, bool)
    for _, range_id, buckets in stage(flags).collect():
        is_frequent.reshape(_BUCKET_RANGES, -1)[range_id] = np.frombuffer(buckets, bool)
    return is_frequent


def _hash_bucket(shingles: np.ndarray) -> np.ndarray:
    return shingles & ((1 << BUCKET_BITS) - 1)


def _shingles(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    words = hash_words(pc.utf8_lower(batch["text"]))
    shingles = words.shingles(range(width)).view(np.int64)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            yield shingles[start : stop - width + 1]
        else:
            yield np.frombuffer(
                xxhash.xxh3_64_digest(words.hashes[start:stop].tobytes()), np.int64
            )


def _shingle_counts(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        np.unique(shingles, return_counts=True) for shingles in _shingles(batch, width)
    )


def _distinct_shingles(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    return (shingles for shingles, _ in _shingle_counts(batch, width))
