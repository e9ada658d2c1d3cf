"""Hashing the words and shingles of a batch of texts inside a task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The numbers of glibc's M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, and the bytes to set them to.
_MALLOC_OPTIONS = {-1: 256 << 20, -3: 32 << 20}


class WordHashes(NamedTuple):
    """The 64-bit hashes of all words of a batch; text i has those from offsets[i] to the next."""

    hashes: np.ndarray
    offsets: np.ndarray

    def shingles(self, places: Sequence[int]) -> np.ndarray:
        """For every start, one hash of the words at `places` from it, even across two texts."""
        count = max(len(self.hashes) - places[-1], 0)
        combined = np.full(count, places[-1], np.uint64)
        for place in places:
            combined *= _ODD_MULTIPLIER
            combined += self.hashes[place : place + count]
        return mix64(combined)

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the place in `hashes` of every run of `width` words within one text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        texts = np.repeat(np.arange(len(counts)), counts)
        skipped = self.offsets[:-1] - (np.cumsum(counts) - counts)
        return texts, np.arange(len(texts)) + skipped[texts]


def hash_words(texts: pa.Array, letters_only: bool = False) -> WordHashes:
    """Split at ASCII white space or, if `letters_only`, at all but letters, marks and digits."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(pieces.flatten())
    owners = pc.list_parent_indices(pieces).to_numpy()
    vocabulary = encoded.dictionary
    codes = encoded.indices
    if letters_only:
        parts = pc.split_pattern_regex(vocabulary, r"[^\pL\pM\pN]+")
        numbered = pa.ListArray.from_arrays(
            parts.offsets, np.arange(len(parts.values))
        ).take(codes)
        owners = owners[pc.list_parent_indices(numbered).to_numpy()]
        vocabulary = parts.values
        codes = numbered.flatten()
    spellings = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    codes = codes.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    offsets = np.searchsorted(owners[is_word], np.arange(len(texts) + 1))
    return WordHashes(hashes[codes[is_word]], offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts `hashes`, and which in that order are the first of their value.

    Sorting numbers is much faster than sorting places, so a hash's low bits carry its place.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~low
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order = np.bitwise_and(order, low, out=order).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        mended = np.argsort(hashes, kind="stable")
        order, hashes = order[mended], hashes[mended]
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return order, is_first


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of `wanted` are among the sorted `keys`, and the places of those that are."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.intp)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[places] == wanted
    return found, places[found]


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", most: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches to `most` or `BATCH_BYTES` of a text or list column, besides their first row."""
    for batch in batches:
        column = batch[by]
        if pa.types.is_list(column.type):
            sizes = pc.multiply(
                pc.list_value_length(column), column.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(column)
        ends = np.cumsum(sizes.to_numpy())
        cuts = np.flatnonzero(np.diff(ends // (most or BATCH_BYTES))) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)
    # A worker outlives its task, and would keep the freed memory while other steps run.
    pa.default_memory_pool().release_unused()


def reuse_freed_memory() -> None:
    """Let this worker keep a bounded reserve of what its arrays free, where glibc allows it.

    Otherwise every block faults its pages in anew, which on virtual machines can cost more than
    the work itself.
    """
    if mallopt := getattr(ctypes.CDLL(None), "mallopt", None):
        for option, size in _MALLOC_OPTIONS.items():
            mallopt(option, size)


def chunk_by_size(
    items: Iterable, size: Callable[..., int], limit: int
) -> Iterator[list]:
    """Lists of consecutive items, each closed as soon as their sizes reach `limit`."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size(item)
        if total >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of Python values as one Arrow batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)], schema
    )
