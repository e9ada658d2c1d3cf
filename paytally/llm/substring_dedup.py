"""Exact substring deduplication: remove long word sequences that repeat within a corpus.

The reference set holds the corpus's distinct candidate passages, sharded so that identical windows
land in the same shard. A suffix automaton is built for each shard. Running text through it yields
matching statistics, and from those the maximal repeated spans.

A small reference set is broadcast, and whole documents are matched without being shuffled. A larger
one would have to pass through the driver, and every document would be scanned once per shard, so
each passage is shuffled to its shard and matched there instead. Both give the same result.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from paytally.llm.corpus import (
    arrow_schema,
    broadcast_if_small,
    map_texts,
    stage,
    text_version,
    texts,
)
from paytally.llm.passages import find_candidate_passages
from paytally.llm.suffix_automaton import SuffixAutomaton, build_automaton
from paytally.llm.words import to_record_batch, split_batches
from paytally.operators.joins import lookup

# An automaton takes about 400 bytes per word in memory, and 40 when serialized.
SHARD_WORDS = 100_000
MAX_BROADCAST_SHARDS = 4

_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
             spans array<struct<start: int, end: int>>"""


def remove_repeated_spans(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Return `doc_id`, the remaining `text`, `n_words`, `n_removed` and `spans` per input row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a sequence of `min_words` words that also starts at another position, in any
    document. All occurrences are removed, and all are detected in the original input. Spans are
    zero-based, end-exclusive word offsets, and are removed along with their trailing whitespace.

    A null text becomes empty. Rows that share a `doc_id` are each matched on their own text, so
    identical rows are treated like any other duplicates. Rows with a null `doc_id` are excluded
    from matching and keep their text. A very long text is matched in full by a single task.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = texts(docs).withColumn("version", text_version(docs))
    passages = find_candidate_passages(docs, min_words)
    reference = stage(
        passages.groupBy("home", "size", "text").agg(expr("count(*) AS copies"))
    )
    n_shards = math.ceil((reference.agg(F.sum("size")).first()[0] or 1) / SHARD_WORDS)
    shards = reference.selectExpr(
        f"pmod(xxhash64(home), {n_shards}) AS shard", "binary(text) AS text", "copies"
    ).groupBy("shard")
    if n_shards <= MAX_BROADCAST_SHARDS:
        return _stream_documents(docs, shards, min_words)
    return _stream_passages(docs, passages, shards, min_words)


def _stream_documents(
    docs: DataFrame, shards: GroupedData, min_words: int
) -> DataFrame:
    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"automaton": [pickle.dumps(tuple(_build_shard_automaton(shard)))]}
        )

    shard_rows = shards.applyInArrow(
        build_pickled_automaton, "automaton binary"
    ).collect()
    automata_bc = docs.sparkSession.sparkContext.broadcast(
        [row.automaton for row in shard_rows]
    )
    schema = arrow_schema(_RESULT_SCHEMA)

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [
            SuffixAutomaton(*pickle.loads(pickled)) for pickled in automata_bc.value
        ]
        for batch in split_batches(batches):
            rows = []
            for doc_id, text in _documents(batch):
                words = [] if doc_id is None else text.split()
                spans = [
                    s
                    for automaton in automata
                    for s in automaton.repeated_spans(words, min_words)
                ]
                rows.append((doc_id, *_remove_spans(text, spans)))
            yield to_record_batch(rows, schema)

    return docs.mapInArrow(dedup_batches, _RESULT_SCHEMA)


def _stream_passages(
    docs: DataFrame, passages: DataFrame, shards: GroupedData, min_words: int
) -> DataFrame:
    ddl = "digest string, start int, end int"
    schema = arrow_schema(ddl)

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_shard_automaton(shard)
        rows = [
            (hashlib.sha256(text).hexdigest()[:32], *span)
            for text in shard["text"].to_pylist()
            for span in automaton.repeated_spans(text.split(), min_words)
        ]
        return pa.table(to_record_batch(rows, schema))

    def dedup_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for (doc_id, text), spans in zip(_documents(batch), batch["spans"].to_pylist()):
            yield doc_id, *_remove_spans(text, spans or [])

    matches = shards.applyInArrow(match_shard, ddl)
    doc_key = ["doc_id", "version"]
    occurrences = passages.selectExpr(
        *doc_key, "offset", "left(sha2(text, 256), 32) AS digest"
    )
    spans = (
        lookup(occurrences, matches, ["digest"], "inner")
        .groupBy(*doc_key)
        .agg(expr("collect_set(array(offset + start, offset + end)) AS spans"))
    )
    spans = broadcast_if_small(stage(spans), "56 + 32 * size(spans)", otherwise="merge")
    return map_texts(docs.join(spans, doc_key, "left"), dedup_batch, _RESULT_SCHEMA)


def _build_shard_automaton(shard: pa.Table) -> SuffixAutomaton:
    passages = map(bytes.split, shard["text"].to_pylist())
    return build_automaton(zip(passages, shard["copies"].to_pylist()))


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    return zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())


def _remove_spans(
    text: bytes, spans: Iterable[tuple[int, int]]
) -> tuple[bytes, int, int, list]:
    """Return the text without `spans`, the total and removed word counts, and the merged spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    chars = np.frombuffer(b" " + text, np.uint8)
    is_space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [
        0,
        *word_starts.take([i for span in merged for i in span], mode="clip"),
        len(text),
    ]
    remaining = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining,
        len(word_starts) - 1,
        sum(end - start for start, end in merged),
        merged,
    )
