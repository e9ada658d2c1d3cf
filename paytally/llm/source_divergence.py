"""Term distribution divergence and distinctive terms for the sources of each language.

The divergence of two sources is the L1 distance between their smoothed term shares (relative
frequencies) over the language's vocabulary. Most terms are absent from most sources, and all terms
absent from a source have the same share, its floor. So the sum starts from a baseline where every
term is absent from both sources, and one pass over the postings corrects it for the terms that are
present. Shares are fixed-point integers, so every sum is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from paytally.llm.corpus import broadcast_if_small, stage
from paytally.llm.postings import term_frequencies
from paytally.llm.words import split_batches

# Shares are stored as floor(share * FIXED_POINT_SCALE) + 1.
FIXED_POINT_SCALE = 1_000_000_000

_GROUP_KEY = ["lang", "source"]
_PAIR_KEY = [
    "lang",
    "least(source_no, other_no) AS low",
    "greatest(source_no, other_no) AS high",
]


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Compute pairwise divergences and the most distinctive terms for each `lang` and `source`.

    A language's vocabulary is the terms that occur in at least `min_documents` of its documents.
    `smoothing` is added to every count. Rows where `part` is 'pair' have another source as `item`
    and the divergence as `value`. Rows where it is 'term' list the source's `top_terms` observed
    terms whose share most exceeds the language-wide share, with the excess as `value`. `rank`
    orders by value descending, then by item.

    A null language, source or text is treated as empty, and duplicate rows count as separate
    documents. A source with no terms has the floor share for every term, and a language with no
    vocabulary has divergences of 0. Texts are never truncated. Empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")

    def share_expr(count: str, total: str) -> str:
        return f"1 + CAST({count} + {smoothing} AS decimal(19)) * {FIXED_POINT_SCALE} div greatest({total}, 1)"

    docs = docs.selectExpr(
        *(f"nvl(string({name}), '') AS {name}" for name in [*_GROUP_KEY, "text"])
    )
    source_index = row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stage(
        docs.select(*_GROUP_KEY).distinct().withColumn("source_no", source_index)
    )
    source_lookup = broadcast_if_small(
        sources, "64 + octet_length(lang) + octet_length(source)"
    )
    terms = term_frequencies(docs.join(source_lookup, _GROUP_KEY), min_documents)
    lang_stats = stage(
        _compute_language_stats(sources, terms, smoothing).selectExpr(
            "*", f"transform(masses, mass -> {share_expr('0', 'mass')}) AS floors"
        )
    )
    totals = broadcast_if_small(
        lang_stats.drop("names"), "octet_length(lang) + 80 * size(floors)"
    )
    shares = terms.join(totals, "lang").selectExpr(
        "lang",
        "term",
        "sources",
        f"zip_with(sources, counts, (s, n) -> {share_expr('n', 'masses[s]')}) AS shares",
        f"{share_expr('aggregate(counts, 0L, (sum, n) -> sum + n)', 'whole_mass')} AS usual",
        "floors",
    )
    distinctive_terms = _rank_items(
        _compute_excess_shares(shares, source_lookup), "term"
    ).filter(col("rank") <= top_terms)
    return _rank_items(_compute_divergences(shares, lang_stats), "pair").union(
        distinctive_terms
    )


def _compute_language_stats(
    sources: DataFrame, terms: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each language's vocabulary size and smoothed token count per source in `names`."""
    vocab_sizes = terms.groupBy("lang").agg(expr("count(*) AS vocabulary"))
    token_counts = (
        terms.selectExpr(
            "lang", "inline(arrays_zip(sources, counts)) AS (source_no, n)"
        )
        .groupBy("lang", "source_no")
        .agg(expr("sum(n) AS tokens"))
    )
    return (
        sources.join(token_counts, ["lang", "source_no"], "left")
        .groupBy("lang")
        .agg(
            expr(
                "sort_array(collect_list(struct(source, nvl(tokens, 0) AS tokens))) AS own"
            )
        )
        .join(vocab_sizes, "lang", "left")
        .fillna({"vocabulary": 0})
        .selectExpr(
            "lang",
            "vocabulary",
            "own.source AS names",
            f"transform(own.tokens, n -> n + {smoothing} * vocabulary) AS masses",
            f"aggregate(own.tokens, {smoothing} * vocabulary, (sum, n) -> sum + n) AS whole_mass",
        )
    )


def _compute_excess_shares(shares: DataFrame, sources: DataFrame) -> DataFrame:
    return (
        shares.selectExpr(
            "*", "inline(arrays_zip(sources, shares)) AS (source_no, share)"
        )
        .filter("share > usual")
        .join(sources, ["lang", "source_no"])
        .selectExpr(*_GROUP_KEY, "term AS item", "share - usual AS value")
    )


def _compute_divergences(shares: DataFrame, lang_stats: DataFrame) -> DataFrame:
    corrections = stage(
        shares.select("lang", "sources", "shares", "floors")
        .mapInArrow(
            _pair_corrections, "lang string, source_no int, corrections array<long>"
        )
        .selectExpr("*", "posexplode(corrections) AS (other_no, correction)")
        .filter("correction != 0")
        .groupBy(*map(expr, _PAIR_KEY))
        .agg(expr("sum(correction) AS correction"))
    )
    baseline_expr = "vocabulary * abs(floors[source_no] - floors[other_no]) AS gap"
    return (
        lang_stats.selectExpr("*", "posexplode(names) AS (source_no, source)")
        .repartition(*_GROUP_KEY)
        .selectExpr("*", "posexplode(names) AS (other_no, item)")
        .filter("source_no != other_no")
        .selectExpr(*_PAIR_KEY, "source", "item", baseline_expr)
        .join(corrections, ["lang", "low", "high"], "left")
        .selectExpr(*_GROUP_KEY, "item", "gap + nvl(correction, 0) AS value")
    )


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the corrections that each source's terms make to its baseline divergences."""
    for batch in split_batches(batches, by="floors"):
        for lang in pc.unique(batch["lang"]):
            terms = batch.filter(pc.equal(batch["lang"], lang))
            floors = terms["floors"][0].values.to_numpy()
            rows = pc.list_parent_indices(terms["sources"]).to_numpy()
            sources = terms["sources"].flatten().to_numpy()
            shares = np.tile(floors, (len(terms), 1))
            present = np.zeros(shares.shape, bool)
            shares[rows, sources], present[rows, sources] = (
                terms["shares"].flatten().to_numpy(),
                True,
            )
            for source in np.unique(sources):
                mask = present[:, source]
                deltas = abs(shares[mask] - shares[mask, source, None]) - abs(
                    floors - floors[source]
                )
                # Correct for a shared term only once, under the source with the lower index.
                deltas[:, :source] *= ~present[mask, :source]
                yield pa.record_batch(
                    {
                        "lang": [lang],
                        "source_no": [source],
                        "corrections": [deltas.sum(axis=0)],
                    }
                )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
