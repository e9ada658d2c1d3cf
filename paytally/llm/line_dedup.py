"""Remove lines that are exact or near duplicates of an earlier line.

Everything runs as DataFrame operations. Identical lines are deduplicated by hash, and the distinct
lines go through the segment-partition join in `edit_join`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from paytally.llm.corpus import broadcast_if_small, stage, text_version, texts
from paytally.llm.edit_distance import let
from paytally.llm.edit_join import Segmentation, find_near_duplicate_lines
from paytally.operators.joins import lookup

_LINES = r"split(text, '\n')"
_PADDING = r"' \t\r'"
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]
_DOCUMENT_KEY = ["doc_id", "version"]


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 20) -> DataFrame:
    """Deduplicate lines across documents. Return `doc_id`, `text`, `n_lines`, `n_exact`, `n_near`.

    Lines are split on LF, trimmed for comparison, and ordered by `doc_id` and then position. A line
    is dropped if it equals an earlier one (`n_exact`), or else if it is within `max_edits` of an
    earlier one and both have at least `min_length` characters (`n_near`). Matching uses the input
    text, so the earlier line may itself be dropped. Blank lines are always kept.

    There is one output row per input row, and null text becomes empty. Duplicate rows count as one
    document and get the same result; different texts with the same `doc_id` are separate documents,
    ordered by hash. Rows with a null `doc_id` are excluded from matching and keep their text. Lines
    are compared in full, with no limit on their length or number.
    """
    docs = texts(docs).withColumn("version", text_version(docs))
    return (
        docs.join(
            _find_duplicate_lines(docs, max_edits, min_length), _DOCUMENT_KEY, "left"
        )
        .selectExpr(
            "doc_id",
            "text",
            "nvl(exact, array()) AS exact",
            "nvl(near, array()) AS near",
        )
        .select(
            "doc_id",
            _remove_lines(col("text"), concat("exact", "near")).alias("text"),
            expr(
                r"1L + octet_length(text) - octet_length(replace(text, '\n')) AS n_lines"
            ),
            expr("bigint(size(exact)) AS n_exact"),
            expr("bigint(size(near)) AS n_near"),
        )
    )


def without_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Deduplicate `text` as `dedup_lines` does, preserving all rows and columns of `docs`."""
    version = text_version(docs)
    duplicates = stage(
        _find_duplicate_lines(
            texts(docs).withColumn("version", version), max_edits, min_length
        )
    )
    same_document = (docs["doc_id"] == duplicates["doc_id"]) & (
        version == duplicates["version"]
    )
    lines_to_drop = concat(duplicates["exact"], duplicates["near"])
    text = _remove_lines(coalesce(docs["text"], lit("")), lines_to_drop).alias("text")
    return docs.join(duplicates, same_document, "left").select(
        *(text if name == "text" else docs[f"`{name}`"] for name in docs.columns)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    return when(size(line_numbers) > 0, let(split(text, "\n"), rebuild_text)).otherwise(
        text
    )


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the `exact` and `near` duplicate line numbers for each document that has any."""
    segmentation = Segmentation(
        max_edits, min_length, class_width=8 * max(max_edits, 1)
    )
    lines = stage(segmentation.with_keys(_explode_lines(docs), "line"))
    distinct_lines = stage(
        lines.groupBy(*_LINE_HASH_COLUMNS).agg(
            expr("min(place) AS place"),
            expr("count(*) AS n"),
            expr("first(keys) AS keys"),
        )
    )
    near_duplicates = find_near_duplicate_lines(
        distinct_lines.selectExpr("*", "0 AS crowd"),
        partial(_read_lines, docs),
        segmentation,
    )
    duplicate_hashes = distinct_lines.filter("n > 1").selectExpr(
        *_LINE_HASH_COLUMNS, "place AS earliest"
    )
    return (
        lookup(
            lines.select(*_LINE_HASH_COLUMNS, "place"),
            duplicate_hashes,
            _LINE_HASH_COLUMNS,
            "inner",
        )
        .filter("place > earliest")
        .selectExpr("place.*", "true AS is_exact")
        .unionByName(near_duplicates.selectExpr("place.*", "false AS is_exact"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            expr("collect_set(IF(is_exact, line_no, NULL)) AS exact"),
            expr("collect_set(IF(is_exact, NULL, line_no)) AS near"),
        )
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its location (`place`) and a 128-bit hash."""
    return (
        docs.filter("doc_id IS NOT NULL")
        .selectExpr(*_DOCUMENT_KEY, f"posexplode({_LINES}) AS (line_no, raw)")
        .selectExpr(
            "struct(doc_id, version, line_no) AS place",
            f"btrim(raw, {_PADDING}) AS line",
        )
        .filter("line != ''")
        .selectExpr(
            "*", "xxhash64(line) AS hash_a", "xxhash64(1, line) AS hash_b", "0 AS crowd"
        )
    )


def _read_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    by_document = places.select("place.*").groupBy(*_DOCUMENT_KEY)
    requested_lines = by_document.agg(expr("collect_set(line_no) AS wanted"))
    return (
        docs.join(
            broadcast_if_small(stage(requested_lines), "56 + 4 * size(wanted)"),
            _DOCUMENT_KEY,
        )
        .selectExpr(*_DOCUMENT_KEY, "wanted", f"{_LINES} AS lines")
        .selectExpr(f"""inline(transform(wanted, n -> struct(
                    struct(doc_id, version, n AS line_no) AS place,
                    btrim(get(lines, n), {_PADDING}) AS line)))""")
    )
