"""Exact similarity join for strings within an edit distance of two.

Split a string into five segments. Two edits affect at most two of them, so the other three appear
unchanged in any match, at positions known to within one character. Each reference string is
indexed under ten blocking keys, one per pair of omitted segments. A query string probes every
possible alignment of the other three (based on Li et al., "Pass-Join", VLDB 2011).

Names are heavily skewed: thousands can share both surnames. Such hot buckets are not compared
pairwise. Their strings differ only in the two omitted segments, so blocking is repeated on just
those segments until every bucket is small. Candidates are never capped or skipped.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame

from paytally.operators.joins import lookup
from paytally.scratch import materialize

MAX_EDITS = 2
HOT_BUCKET_THRESHOLD = 64

_NUM_SEGMENTS = 5
_EDITED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))

# A split is (first edited segment, second edited segment, length change of the first segment,
# total length change).
_EXACT_SPLITS = [(first, second, 0, 0) for first, second in _EDITED_SEGMENT_PAIRS]
_SHIFTED_SPLITS = sorted(
    {
        # The boundary between adjacent segments is irrelevant. This also covers two edits within
        # a single segment.
        (
            first,
            second,
            0 if second == first + 1 else first_delta,
            first_delta + second_delta,
        )
        for (first, second), first_delta, second_delta in product(
            _EDITED_SEGMENT_PAIRS, (-1, 0, 1), (-1, 0, 1)
        )
    }
)


def find_similar_pairs(
    queries: DataFrame,
    references: DataFrame,
    max_bucket_size: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all pairs within two edits as (`sought`, `known`, `distance`).

    Both inputs must have a `text` column of distinct values.
    """
    initial_exprs = ["text", "text AS rest", "0L AS bucket"]
    queries, references = queries.selectExpr(*initial_exprs), references.selectExpr(
        *initial_exprs
    )
    candidates = []
    while True:
        queries, references = _generate_blocking_keys(
            queries, _SHIFTED_SPLITS
        ), _generate_blocking_keys(references, _EXACT_SPLITS)
        hot_buckets = materialize(
            references.filter(f"length(rest) > {MAX_EDITS}")
            .groupBy("bucket")
            .count()
            .filter(f"count > {max_bucket_size}")
        )
        # Force a sort-merge join: Spark estimates the exploded rows at their input size and
        # would otherwise broadcast them.
        candidates.append(
            references.join(hot_buckets, "bucket", "left_anti")
            .selectExpr("bucket", "text AS known")
            .join(
                queries.selectExpr("bucket", "text AS sought").hint("merge"), "bucket"
            )
        )
        if hot_buckets.isEmpty():
            break
        queries, references = (
            materialize(lookup(df, hot_buckets, ["bucket"], "left_semi").distinct())
            for df in (queries, references)
        )
    return (
        reduce(DataFrame.unionByName, candidates)
        .selectExpr(
            "sought", "known", f"levenshtein(sought, known, {MAX_EDITS}) AS distance"
        )
        .filter("distance >= 0")
        .distinct()
    )


def _generate_blocking_keys(
    df: DataFrame, splits: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Per string and split, hash the unedited segments into `bucket` and put the others in `rest`."""

    def boundary_sql(segment: str) -> str:
        return f"int(({segment}) * size DIV {_NUM_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    splits_sql = ", ".join(f"struct{split}" for split in splits)
    return (
        df.selectExpr(
            "*", f"inline(array({splits_sql})) AS (first, second, shift, growth)"
        )
        .selectExpr("*", "length(rest) - growth AS size")
        .selectExpr(
            "*",
            f"{boundary_sql('first')} AS a",
            f"{boundary_sql('second + 1')} + growth AS d",
        )
        .selectExpr(
            "*",
            f"IF(second = first + 1, a, {boundary_sql('first + 1')} + shift) AS b",
            f"IF(second = first + 1, a, {boundary_sql('second')} + shift) AS c",
        )
        .filter("size >= 0 AND a <= b AND c <= d")
        .selectExpr(
            "text",
            f"concat({substring_sql('a', 'b')}, {substring_sql('c', 'd')}) AS rest",
            f"""xxhash64(bucket, size, first, second,
                {substring_sql('0', 'a')}, {substring_sql('b', 'c')}, {substring_sql('d', 'length(rest)')}) AS bucket""",
        )
    )
