"""Detect benchmark contamination in documents using only DataFrame operations.

Each document is scanned in full with sliding windows sized to the benchmark items, and each window
gets a SimHash of its words. A multi-index over fingerprint blocks finds every item window within a
Hamming radius. Its key length grows with the benchmark and corpus, which affects cost but never the
matches. Each match implies a start offset for the item. The item-length span at that offset is then
scored by the fraction of the item's weight that their shared shingles cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from paytally.llm.corpus import (
    broadcast_if_small,
    repartition_for_compute,
    stage,
    texts,
)
from paytally.llm.simhash import MultiIndex, with_simhash
from paytally.operators.joins import lookup

# Longer items are matched on any window of this many words, but are still compared in full.
MAX_WINDOW = 63
# Used only to estimate the number of windows in a corpus.
_BYTES_PER_WORD = 6

_WORDS = r"""transform(regexp_extract_all(upper(text), '[\\p{L}\\p{N}\\p{M}]+', 0),
                       word -> xxhash64(word))"""


class WindowSize(NamedTuple):
    """Sliding window `width` and `stride`, in words, for items of at least `shortest` words."""

    shortest: int
    width: int
    stride: int


def window_sizes(item_lengths: Sequence[int], slack: float) -> list[WindowSize]:
    """Choose window sizes so that items of similar length share one.

    A window may be shorter than its items by up to the fraction `slack`. Width and stride guarantee
    that every occurrence of an item contains a full window. With zero slack, each length gets
    windows of exactly that size at every position.
    """
    sizes: list[WindowSize] = []
    for length in sorted(item_lengths):
        if sizes and (
            sizes[-1].width == MAX_WINDOW or sizes[-1].width >= length * (1 - slack)
        ):
            continue
        width = min(length - int(length * slack / 2), MAX_WINDOW)
        sizes.append(
            WindowSize(length, width, min(length - width, int(width * slack)) + 1)
        )
    return sizes


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    slack: float = 0.25,
) -> DataFrame:
    """Find occurrences of benchmark items (`item_id`, `text`) in the documents.

    Returns `doc_id`, `item_id`, `start` and `similarity`. Words are case-insensitive runs of
    letters and digits. `start` is a zero-based word offset, negative if the document begins partway
    through the item.

    `similarity` is the weighted fraction of the item's words covered by a shingle that also occurs
    in the matched span, so changing one word loses only that word's weight. Each word takes the
    weight of its rarest shingle across the items, which down-weights common boilerplate. An item
    shorter than a shingle is treated as a single shingle.

    Items and texts without words never match, and rows with a null `doc_id` are ignored. Duplicate
    rows count once. Items with identical words are each reported, even with a null `item_id`.
    """
    tokenized = stage(
        benchmark.selectExpr("item_id", f"{_WORDS} AS words")
        .filter("size(words) > 0")
        .selectExpr("*", "xxhash64(words) AS item", "size(words) AS length")
        .distinct()
    )
    items = tokenized.select("item", "length", "words").distinct()
    lengths = items.selectExpr(f"least(length, {2 * MAX_WINDOW})").distinct().collect()
    sizes = window_sizes([length for (length,) in lengths] or [MAX_WINDOW], slack)
    candidates = stage(_find_candidates(texts(docs), items, sizes, radius))
    scores = _compute_similarities(
        candidates.drop("doc_id", "start").distinct(), items, shingle_words
    )
    leaks = lookup(
        candidates.drop("words"),
        scores.filter(col("similarity") >= threshold),
        ["wording"],
        "inner",
    )
    return leaks.join(tokenized.select("item", "item_id"), "item").select(
        "doc_id", "item_id", "start", "similarity"
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns `doc_id`, `contaminated`, `n_items` and the highest `similarity` for each input row; the
    last two are 0 if nothing matches. See `find_leaks` for the `options` and edge cases.
    """
    leak_stats = (
        find_leaks(docs, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            expr("count(DISTINCT struct(item_id)) AS n"),
            expr("max(similarity) AS best"),
        )
    )
    return lookup(texts(docs).select("doc_id"), leak_stats, ["doc_id"]).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "nvl(n, 0) AS n_items",
        "nvl(best, 0) AS similarity",
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, sizes: Sequence[WindowSize], radius: int
) -> DataFrame:
    """Return the item-length span around each document window within `radius` of an item window."""

    def estimate_windows_per_width() -> float:
        num_words = (
            docs.agg(expr("sum(octet_length(text))")).first()[0] or 0
        ) / _BYTES_PER_WORD
        return sum(num_words / size.stride for size in sizes) / len(sizes)

    item_windows = stage(_item_windows(items, sizes))
    counts_per_width = [
        count for _, count in item_windows.groupBy("width").count().collect()
    ]
    index = MultiIndex.cheapest(radius, counts_per_width, estimate_windows_per_width)
    item_keys = index.stored_keys(
        repartition_for_compute(item_windows, "item", "item_position"), "width"
    ).selectExpr(
        "key", "item", "length", "item_position", "fingerprint AS item_fingerprint"
    )
    matches = (
        index.probe_keys(_document_windows(docs, sizes), "width")
        .join(broadcast_if_small(item_keys, row_bytes=64, otherwise="merge"), "key")
        .filter(f"bit_count(fingerprint ^ item_fingerprint) <= {radius}")
        .groupBy("doc_id")
        .agg(
            expr(
                "collect_set(struct(item, length, position - item_position AS start)) AS finds"
            )
        )
    )
    return (
        docs.join(broadcast_if_small(stage(matches), "48 + 40 * size(finds)"), "doc_id")
        .selectExpr("doc_id", "finds", f"{_WORDS} AS words")
        .selectExpr("doc_id", "words", "inline(finds)")
        .withColumn(
            "words",
            expr("slice(words, greatest(start, 0) + 1, length + least(start, 0))"),
        )
        .withColumn("wording", xxhash64("item", "words"))
    )


def _item_windows(items: DataFrame, sizes: Sequence[WindowSize]) -> DataFrame:
    cases = " ".join(
        f"WHEN length >= {size.shortest} THEN {size.width}" for size in sizes[::-1]
    )
    with_sizes = items.selectExpr("*", f"CASE {cases} END AS width", "1 AS stride")
    return _fingerprint_windows(with_sizes, sizes[-1].width).selectExpr(
        "item", "length", "width", "position AS item_position", "fingerprint"
    )


def _document_windows(docs: DataFrame, sizes: Sequence[WindowSize]) -> DataFrame:
    size_structs = ", ".join(f"struct({size.width}, {size.stride})" for size in sizes)
    with_sizes = (
        docs.filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", f"{_WORDS} AS words")
        .selectExpr("*", f"inline(array({size_structs})) AS (width, stride)")
    )
    return _fingerprint_windows(with_sizes, sizes[-1].width)


def _fingerprint_windows(rows: DataFrame, max_width: int) -> DataFrame:
    """Explode `words` into sliding windows by `width` and `stride`, and add a SimHash to each."""
    windows = rows.selectExpr(
        "*",
        """explode(IF(size(words) < width, array(), sequence(0, size(words) - width, stride)))
           AS position""",
    ).selectExpr("* EXCEPT (words)", "slice(words, position + 1, width) AS window")
    return with_simhash(windows, "window", max_width)


def _compute_similarities(
    candidates: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the `similarity` of each distinct `wording` to its item, omitting zero scores."""
    width = f"least({shingle_words}, length)"
    shingles_expr = f"""transform(sequence(1, greatest(size(words) - {width} + 1, 1)),
                             at -> xxhash64(slice(words, at, {width})))"""
    item_shingles = items.selectExpr(
        "item", f"{width} AS width", f"{shingles_expr} AS expected"
    )
    frequencies = (
        item_shingles.selectExpr("explode(array_distinct(expected)) AS shingle")
        .groupBy("shingle")
        .agg(expr("count(*) AS items"))
    )
    # Filter early: most candidates share only frequent words with their item, and no shingles.
    overlapping = (
        candidates.selectExpr("wording", "item", f"{shingles_expr} AS seen")
        .join(stage(item_shingles), "item")
        .filter("arrays_overlap(seen, expected)")
    )
    shingle_matches = overlapping.selectExpr(
        "*",
        "map_from_entries(transform(array_distinct(seen), shingle -> (shingle, true))) AS has",
    ).selectExpr(
        "wording",
        "width",
        "inline(transform(expected, (shingle, at) -> struct(shingle, at, has[shingle] AS found)))",
    )
    # Integer weights make the sums independent of row order.
    weight = f"bigint(1e6 * (1 + ln({max(items.count(), 1)} / items)))"
    return (
        lookup(shingle_matches, frequencies, ["shingle"])
        .selectExpr(
            "*", f"{weight} AS weight", "explode(sequence(at, at + width - 1)) AS word"
        )
        .groupBy("wording", "word")
        .agg(
            expr("max(weight) AS weight"), expr("max(IF(found, weight, 0)) AS covered")
        )
        .groupBy("wording")
        .agg(expr("sum(covered) / sum(weight) AS similarity"))
    )
