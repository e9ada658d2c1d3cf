"""Compute term frequencies per source using single-pass in-memory indexing (SPIMI).

Each task buffers postings in a block until it reaches the memory limit, then spills the block to
shared storage as a run: sorted by term and split into hash shards and pages. Each shard's runs are
combined by a k-way heap merge that holds one page per run. A term has one entry per run regardless
of its frequency, and large numbers of runs are merged in multiple passes, so per-task memory does
not grow with the corpus.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from paytally.llm.corpus import arrow_schema, shuffle_partitions, stage
from paytally.llm.words import to_record_batch, chunk_by_size, split_batches

BLOCK_BYTES = 16 << 20
PAGE_POSTINGS = 4_096
RUNS_PER_MERGE = 512

_ENTRY_SCHEMA = pa.schema(
    {
        # The term and its language, separated by a space.
        "key": pa.binary(),
        "documents": pa.int64(),
        "sources": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)
_PAGE_SCHEMA = "run long, shard int, first_key binary, size long, page binary"

# Translation table that lowercases ASCII letters and maps all other ASCII characters to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()


def term_frequencies(docs: DataFrame, min_documents: int = 1) -> DataFrame:
    """Return frequencies of terms that occur in at least `min_documents` texts of their language.

    `docs` has non-null `lang`, `source_no` and `text` columns. A term is a sequence of lowercased
    ASCII letters and non-ASCII characters. The result has `lang`, `term`, `documents` (document
    frequency), and the `sources` containing the term in ascending order with their `counts`.
    """
    shards = shuffle_partitions(docs)
    schema = arrow_schema(_PAGE_SCHEMA)
    spill = partial(_spill_runs, shards=shards, schema=schema)
    pages = stage(
        docs.select("lang", "source_no", "text").mapInArrow(spill, _PAGE_SCHEMA)
    )
    n_runs = pages.select("run").distinct().count()
    while n_runs > RUNS_PER_MERGE:
        n_runs = math.ceil(n_runs / RUNS_PER_MERGE)
        by_run = pages.withColumn("run", pmod(xxhash64("run"), n_runs)).repartition(
            "run", "shard"
        )
        pages = stage(
            _sort_pages(by_run).mapInArrow(
                partial(_compact_runs, schema=schema), _PAGE_SCHEMA
            )
        )
    by_shard = pages.withColumn("run", lit(0)).repartitionById(shards, "shard")
    merged = _sort_pages(by_shard).mapInArrow(
        lambda batches: (entries for _, entries in _merge_runs(batches, min_documents)),
        "key binary, documents long, sources array<int>, counts array<long>",
    )
    return stage(
        merged.selectExpr("split(string(key), ' ', 2) AS parts", "*").selectExpr(
            "parts[1] AS lang", "parts[0] AS term", "documents", "sources", "counts"
        )
    )


def _spill_runs(
    batches: Iterator[pa.RecordBatch], shards: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    blocks = chunk_by_size(
        map(_index, split_batches(batches)), lambda part: part.nbytes, BLOCK_BYTES
    )
    for run, block in enumerate(blocks, start=TaskContext.get().partitionId() << 32):
        partials = pa.concat_batches(block)
        encoded = pc.dictionary_encode(partials["key"])
        keys = encoded.dictionary
        shard_ids = (
            np.fromiter(map(zlib.crc32, _listed(keys)), np.int64, len(keys)) % shards
        )
        order = pc.sort_indices(keys).to_numpy().astype(np.int64)
        order = order[np.argsort(shard_ids[order], kind="stable")]
        entries = _merge_partial_entries(
            partials, np.argsort(order)[encoded.indices.to_numpy()], keys.take(order)
        )
        used_shards, starts = np.unique(shard_ids[order], return_index=True)
        pages = [
            page
            for shard, (start, stop) in zip(used_shards, pairwise([*starts, len(keys)]))
            for page in _serialize_pages(run, shard, entries[start:stop])
        ]
        yield to_record_batch(pages, schema)
        pa.default_memory_pool().release_unused()


def _index(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build unsorted inverted index entries for a batch of texts."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in _listed(batch["text"].cast(pa.binary()))
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    terms = pc.dictionary_encode(tokens.flatten())
    langs = pc.dictionary_encode(batch["lang"])
    codes = terms.indices.to_numpy().astype(np.int64)
    postings = codes << 32 | pc.list_parent_indices(tokens).to_numpy()
    is_term = pc.binary_length(terms.dictionary).to_numpy() > 0
    postings, counts = np.unique(postings[is_term[codes]], return_counts=True)
    rows = postings.astype(np.int32)
    keys, key_ids = np.unique(
        postings - rows + langs.indices.to_numpy()[rows], return_inverse=True
    )
    key_strings = pc.binary_join_element_wise(
        terms.dictionary.take(keys >> 32),
        langs.dictionary.take(keys.astype(np.int32)),
        " ",
    )
    sources = batch["source_no"].to_numpy()[rows]
    return _build_entries(
        key_strings.cast(pa.binary()), np.bincount(key_ids), key_ids, sources, counts
    )


def _merge_partial_entries(
    partials: pa.RecordBatch, key_ids: np.ndarray, keys: pa.Array
) -> pa.RecordBatch:
    """Merge partial entries into one per key. `key_ids` holds each one's index into `keys`."""
    return _build_entries(
        keys,
        _sum_by_index(key_ids, partials["documents"].to_numpy(), len(keys)),
        key_ids[pc.list_parent_indices(partials["sources"]).to_numpy()],
        partials["sources"].flatten().to_numpy(),
        partials["counts"].flatten().to_numpy(),
    )


def _build_entries(
    keys: pa.Array,
    documents: np.ndarray,
    key_ids: np.ndarray,
    sources: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    posting_keys, inverse = np.unique(key_ids << 32 | sources, return_inverse=True)
    offsets = np.searchsorted(posting_keys >> 32, np.arange(len(keys) + 1))
    postings = posting_keys.astype(np.int32), _sum_by_index(
        inverse, counts, len(posting_keys)
    )
    posting_lists = (pa.ListArray.from_arrays(offsets, values) for values in postings)
    return pa.record_batch([keys, documents, *posting_lists], _ENTRY_SCHEMA)


def _sum_by_index(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, places, values)
    return sums


def _listed(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _serialize_pages(run: int, shard: int, entries: pa.RecordBatch) -> Iterator[tuple]:
    offsets = entries["sources"].offsets.to_numpy()[:-1]
    boundaries = np.flatnonzero(np.diff((offsets - offsets[0]) // PAGE_POSTINGS)) + 1
    for start, stop in pairwise([0, *boundaries, len(entries)]):
        page = entries[start:stop].serialize()
        packed = pa.compress(page, "zstd", asbytes=True)
        yield run, shard, entries["key"][start].as_py(), page.size, packed


def _sort_pages(pages: DataFrame) -> DataFrame:
    return pages.sortWithinPartitions("run", "shard", "first_key")


def _compact_runs(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for (run, shard), entries in _merge_runs(batches, min_documents=1):
        yield to_record_batch(list(_serialize_pages(run, shard, entries)), schema)


def _merge_runs(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield the sorted, merged entries of each output run and shard in bounded batches."""
    rows = (row for batch in batches for row in zip(*map(_listed, batch.columns)))
    for run_and_shard, pages in groupby(rows, itemgetter(0, 1)):
        by_key = groupby(
            _heap_merge(_Page.read(*page[-2:]) for page in pages), itemgetter(0)
        )
        terms = (list(entries) for _, entries in by_key)
        frequent_terms = (
            term for term in terms if sum(map(itemgetter(2), term)) >= min_documents
        )
        for chunk in chunk_by_size(frequent_terms, len, 8 * PAGE_POSTINGS):
            yield run_and_shard, _aggregate_postings(chunk)


@dataclass(eq=False)
class _Page:
    entries: pa.RecordBatch

    @classmethod
    def read(cls, size: int, packed: bytes) -> _Page:
        return cls(
            pa.ipc.read_record_batch(pa.decompress(packed, size, "zstd"), _ENTRY_SCHEMA)
        )

    def cursor(self, number: int) -> Iterator[tuple]:
        """Iterate over entries as (key, number, documents, page, row). `number` breaks key ties."""
        keys = _listed(self.entries["key"])
        documents = _listed(self.entries["documents"])
        return zip(keys, repeat(number), documents, repeat(self), count())


def _heap_merge(pages: Iterable[_Page]) -> Iterator[tuple]:
    """Yield all entries in key order. `pages` must be sorted by first key."""
    heap, cursors = [], {}

    def pop_entries_before(limit: tuple | None) -> Iterator[tuple]:
        while heap and (limit is None or heap[0] < limit):
            page_id = heap[0][1]
            if next_entry := next(cursors[page_id], None):
                yield heapq.heapreplace(heap, next_entry)
            else:
                del cursors[page_id]
                yield heapq.heappop(heap)

    for page_id, page in enumerate(pages):
        cursors[page_id] = page.cursor(page_id)
        first_entry = next(cursors[page_id])
        yield from pop_entries_before(first_entry)
        heapq.heappush(heap, first_entry)
    yield from pop_entries_before(None)


def _aggregate_postings(terms: list[list[tuple]]) -> pa.RecordBatch:
    """Sum the postings for each term, using a single `take` per page."""
    rows = defaultdict(list)
    key_ids = defaultdict(list)
    for key_id, entries in enumerate(terms):
        for *_, page, row in entries:
            rows[page].append(row)
            key_ids[page].append(key_id)
    partials = pa.concat_batches(
        [page.entries.take(indices) for page, indices in rows.items()]
    )
    keys = pa.array([entries[0][0] for entries in terms], pa.binary())
    return _merge_partial_entries(
        partials, np.concatenate(list(key_ids.values())), keys
    )
