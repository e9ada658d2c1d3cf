"""Extract candidate duplicate passages so that identical windows share a grouping key, `home`.

Every window of words has an anchor: the minimum hash of its shorter shingles (Schleimer et al.,
"Winnowing", SIGMOD 2003). Identical windows have the same anchor, so a window whose anchor occurs
once cannot be a duplicate. Every other window is assigned its anchor's `home`, which identifies one
page of one document containing that anchor. A hash collision only adds a false positive candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paytally.llm.corpus import map_texts, stage
from paytally.llm.words import hash_words, split_batches
from paytally.operators.joins import lookup

# Together these limit skew by bounding the data per `home` key, however frequent a phrase is.
PAGE_WORDS = 512
MAX_ANCHOR_USES = 256

_HOT_ANCHOR = 0
_SEGMENT_KEY = ["doc_id", "version", "offset"]
_RUN_SCHEMA = (
    "doc_id long, version long, offset int, first int, last int, anchor long, uses int"
)


def find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the passages that may contain a repeated window of words.

    `docs` has `doc_id`, `version` and `text`. The result has `doc_id`, `version`, `offset` (in
    words), `home`, `size` and single-spaced `text`.

    Each occurrence of a repeated window falls in exactly one passage. Around a hot anchor, such as
    a boilerplate phrase in many different sentences, whole windows are used as anchors instead.
    """
    segments = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "version", "0 AS offset", "text"
    )
    candidates = _refine_candidates(
        segments, window, window // 3 + 1, f"uses > {MAX_ANCHOR_USES}"
    )
    hot_segments = candidates.filter(f"home = {_HOT_ANCHOR}").select(*segments.columns)
    return candidates.filter(f"home != {_HOT_ANCHOR}").unionByName(
        _refine_candidates(hot_segments, window, window, "false")
    )


def _refine_candidates(
    segments: DataFrame, window: int, anchor_words: int, is_hot_expr: str
) -> DataFrame:
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _anchor_runs(batch, window, anchor_words)

    runs = stage(segments.mapInArrow(find_runs, _RUN_SCHEMA))
    # The document hash fills the high bits, so adjacent anchors of a duplicated passage resolve to
    # the same document.
    page_expr = f"shiftleft(xxhash64(doc_id, version), 24) | (1 + (offset + first) div {PAGE_WORDS})"
    anchor_groups = (
        runs.groupBy("anchor")
        .agg(expr("sum(uses) AS uses"), expr(f"min({page_expr}) AS page"))
        .filter("uses > 1")
        .selectExpr("anchor", f"IF({is_hot_expr}, {_HOT_ANCHOR}, page) AS home")
    )
    candidate_runs = (
        lookup(runs, stage(anchor_groups), ["anchor"], "inner")
        .groupBy(*_SEGMENT_KEY)
        .agg(expr("sort_array(collect_set(struct(first, last, home))) AS runs"))
    )
    return stage(
        map_texts(
            segments.join(stage(candidate_runs), _SEGMENT_KEY),
            lambda batch: _extract_passages(batch, window),
            "doc_id long, version long, offset int, home long, size int, text string",
        )
    )


def _anchor_runs(
    batch: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    """Return runs of consecutive windows, `first` to `last`, that share an anchor.

    `uses` is 2 if the anchor repeats within the run, and 1 otherwise.
    """
    words = hash_words(batch["text"])
    anchors, positions = _sliding_minimum(
        words.shingles(range(anchor_words)), window - anchor_words + 1
    )
    rows, starts = words.starts(window)
    anchors = anchors[starts]
    positions = positions[starts]
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(is_start)
    last = np.flatnonzero(np.roll(is_start, -1))
    rows = rows[first]
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in _SEGMENT_KEY},
            "first": (starts[first] - words.offsets[rows]).astype(np.int32),
            "last": (starts[last] - words.offsets[rows]).astype(np.int32),
            "anchor": anchors[first].view(np.int64),
            "uses": (1 + (positions[first] != positions[last])).astype(np.int32),
        }
    )


def _sliding_minimum(values: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and its leftmost index for each window of `span` values, by doubling."""
    positions = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return values, positions


def _extract_passages(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """Yield one passage for each contiguous sequence of runs with the same `home` key."""
    rows = pc.list_parent_indices(batch["runs"]).to_numpy()
    first, last, keys = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (
        (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]) | (first[1:] != last[:-1] + 1)
    )
    spans = np.column_stack(
        [rows[is_start], first[is_start], last[np.roll(is_start, -1)], keys[is_start]]
    )
    doc_ids, versions, offsets = (batch[name].to_pylist() for name in _SEGMENT_KEY)
    texts = batch["text"].cast(pa.binary())
    current_row = None
    words = []
    for row, start, last_start, group_key in spans.tolist():
        if row != current_row:
            current_row = row
            words = texts[row].as_py().split()
        passage = words[start : last_start + window]
        segment_key = doc_ids[row], versions[row], offsets[row] + start
        yield *segment_key, group_key, len(passage), b" ".join(passage)
