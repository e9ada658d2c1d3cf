"""Detect personal data (PII), bootstrapping context patterns to find what fixed formats miss.

Well-formed identifiers are the seeds. The words around each identifier-like mention form its
context patterns, giving a bipartite graph of patterns and distinct instances. Confidence propagates
alternately from instances to the patterns they occur in, and from high-confidence patterns to their
other instances (based on Agichtein and Gravano, "Snowball", 2000).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from paytally.llm.corpus import map_texts, stage, texts
from paytally.llm.identifiers import KINDS, extract_context_patterns, find_mentions
from paytally.llm.pattern_counts import count_occurrences
from paytally.operators.joins import lookup

OTHER = "other"

_MENTIONS_SCHEMA = """doc_id long, mentions array<struct<
    kind: string, start: int, end: int, instance: string, patterns: array<string>>>"""
_KIND_ORDER = f"array_position(array{(*KINDS, OTHER)}, span.kind)"


class PersonalData(NamedTuple):
    """`documents` has `doc_id` and `spans`; `patterns` has `pattern`, `kind` and `confidence`."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.6,
    smoothing: float = 3.0,
    min_specificity: float = 0.05,
    max_iterations: int = 4,
) -> PersonalData:
    """Return the PII spans for every input row, along with the learned patterns.

    A span has `kind`, `start`, `end` (code points, end exclusive), `learned` and `confidence`.
    Spans are ordered by kind (email, ip, card, phone, other) and start. Rule-based spans are
    always retained.

    A pattern is used only if its words are adjacent to a mention in at least `min_specificity` of
    their occurrences, which excludes stop words like "the". Its confidence is the sum of its
    distinct instances' confidences divided by (instance count + `smoothing`), so duplicates add no
    evidence and a few instances are not enough. Its kind is the one with at least two thirds of
    that evidence, or "other" if there is none. An instance inherits the kind and confidence of its
    best pattern scoring at least `min_confidence`, and these apply wherever else it is mentioned.
    Bootstrapping stops when no instances are added, or after `max_iterations` to limit drift.

    Null and empty texts have no spans. Rows with a duplicate `doc_id` each get the spans of their
    own text. Rows with a null `doc_id` contribute evidence but get only rule-based spans. Long
    texts are not truncated.
    """
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    docs = texts(docs)
    # Texts with the same id share learned spans only if they have the same mentions.
    join_keys = ["doc_id", "version"]
    scanned = stage(
        map_texts(docs, _scan, _MENTIONS_SCHEMA).withColumn(
            "version", xxhash64("mentions")
        )
    )
    mentions = scanned.selectExpr(*join_keys, "inline(mentions)")
    edges = _build_pattern_graph(
        docs, mentions, min_confidence, smoothing, min_specificity
    )
    patterns, instances = _bootstrap(edges, mentions, min_confidence, max_iterations)
    learned_spans = (
        lookup(
            mentions.filter("kind IS NULL").drop("kind"),
            instances,
            ["instance"],
            "inner",
        )
        .groupBy(*join_keys)
        .agg(
            expr(
                "collect_set(struct(kind, start, end, true AS learned, confidence)) AS more"
            )
        )
    )
    rule_spans_expr = """transform(filter(mentions, m -> m.kind IS NOT NULL), m -> struct(
        m.kind AS kind, m.start AS start, m.end AS end, false AS learned, 1D AS confidence))"""
    spans_expr = f"""sort_array(transform(
        {rule_spans_expr} || nvl(more, array()), span -> struct({_KIND_ORDER} AS place, span AS span))).span"""
    documents = lookup(scanned, learned_spans, join_keys).selectExpr(
        "doc_id", f"{spans_expr} AS spans"
    )
    return PersonalData(documents, patterns)


def _scan(batch: pa.RecordBatch) -> Iterator[tuple]:
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        yield doc_id, [
            _build_mention(text, *mention) for mention in find_mentions(text)
        ]


def _build_mention(text: str, kind: str | None, start: int, end: int) -> tuple:
    instance = xxhash.xxh3_128_hexdigest(text[start:end].lower().encode())
    return kind, start, end, instance, extract_context_patterns(text, start, end)


def _build_pattern_graph(
    docs: DataFrame,
    mentions: DataFrame,
    min_confidence: float,
    smoothing: float,
    min_specificity: float,
) -> DataFrame:
    """Return pattern-instance edges for specific patterns that could reach `min_confidence`.

    The `say` column is the edge weight of each `instance`.
    """
    pair_counts = stage(
        mentions.selectExpr("explode(patterns) AS pattern", "instance")
        .groupBy("pattern", "instance")
        .agg(expr("count(*) AS mentions"))
    )
    candidates = stage(
        pair_counts.groupBy("pattern")
        .agg(expr("count(*) AS n"), expr("sum(mentions) AS mentions"))
        .filter(f"n / (n + {smoothing}D) >= {min_confidence}")
    )
    pattern_weights = (
        candidates.join(
            count_occurrences(docs, candidates.select("pattern")), "pattern"
        )
        .filter(f"mentions >= {min_specificity}D * occurrences")
        .selectExpr("pattern", f"1 / (n + {smoothing}D) AS say")
    )
    return stage(
        lookup(pair_counts.drop("mentions"), pattern_weights, ["pattern"], "inner")
    )


def _bootstrap(
    edges: DataFrame, mentions: DataFrame, min_confidence: float, max_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and labeled instances, each with `kind` and `confidence`."""
    seeds = mentions.filter("kind IS NOT NULL").selectExpr(
        "instance", "kind", "1D AS confidence"
    )
    instances = stage(_best_kind(seeds))
    instance_count = instances.count()
    for _ in range(max_iterations):
        patterns = stage(
            _score_patterns(edges, instances).filter(f"confidence >= {min_confidence}D")
        )
        candidates = edges.join(patterns, "pattern").select(*instances.columns)
        instances = stage(_best_kind(instances.unionByName(candidates)))
        previous_count = instance_count
        instance_count = instances.count()
        if instance_count == previous_count:
            break
    return patterns, instances


def _score_patterns(edges: DataFrame, instances: DataFrame) -> DataFrame:
    kind_expr = f"IF(3 * main.evidence >= 2 * confidence, main.kind, '{OTHER}') AS kind"
    return (
        edges.join(instances, "instance")
        .groupBy("pattern", "kind")
        .agg(expr("sum(confidence * say) AS evidence"))
        .groupBy("pattern")
        .agg(
            expr("round(sum(evidence), 9) AS confidence"),
            expr("max(struct(evidence, kind)) AS main"),
        )
        .selectExpr("pattern", kind_expr, "confidence")
    )


def _best_kind(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("instance").agg(
        expr("max(struct(confidence, kind)) AS best")
    )
    return best.select("instance", "best.kind", "best.confidence")
