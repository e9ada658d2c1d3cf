"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is one task, so
neither side has to fit on one machine. A task builds an inverted index of its candidates,
accumulates each query term's weighted postings into dense score arrays, and selects the top k with
a partial sort. The per-block results are then merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from paytally.llm.corpus import arrow_schema

# Approximate number of vector components per query or candidate block.
BLOCK_COMPONENTS = 1 << 20
# Approximate number of cells in the score matrix for one batch of queries.
SCORE_CELLS = 1 << 18

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x), returning `vec_id`, `vector`.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return (
        embeddings.select("vec_id", "embedding")
        .filter(f"vec_id IS NOT NULL AND {all_finite}")
        .selectExpr(
            "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
        )
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`. Candidates with the query's own id are
    excluded, and ties go to the smaller id. Shorter vectors are treated as zero-padded. Scores are
    exact, and the search fails if one could overflow 64 bits. Duplicate rows and rows containing
    nulls are dropped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, num_query_blocks), (candidates, num_candidate_blocks) = map(
        _assign_blocks, (queries, candidates)
    )
    replicated_queries = queries.selectExpr(
        "block AS row",
        f"explode(sequence(0, {num_candidate_blocks - 1})) AS column",
        "vec_id",
        "vector",
    )
    replicated_candidates = candidates.selectExpr(
        f"explode(sequence(0, {num_query_blocks - 1})) AS row",
        "block AS column",
        "vec_id",
        "vector",
    )
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search(query_block, candidate_block, k), schema)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicated_queries.groupBy("row", "column")
        .cogroup(replicated_candidates.groupBy("row", "column"))
        .applyInArrow(search_block_pair, _MATCH_SCHEMA)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _assign_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    num_components = vectors.agg(expr("sum(size(vector) + 1)")).first()[0] or 1
    num_blocks = math.ceil(num_components / BLOCK_COMPONENTS)
    return (
        vectors.selectExpr(
            "*", f"pmod(hash(vec_id), {num_blocks}) AS block"
        ).distinct(),
        num_blocks,
    )


def _search(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    candidates = candidates.sort_by("vec_id")
    vec_ids = candidates["vec_id"].to_numpy()
    postings = dict(_build_inverted_index(candidates["vector"].combine_chunks()))
    for batch in queries.to_batches(max(SCORE_CELLS // max(len(vec_ids), 1), 1)):
        scores = np.zeros((len(batch), len(vec_ids)), np.int64)
        score_bounds = np.zeros(len(batch))
        for term, (query_rows, query_weights) in _build_inverted_index(batch["vector"]):
            if term in postings:
                _accumulate_scores(scores, query_rows, query_weights, *postings[term])
                score_bounds[query_rows] += (
                    np.fabs(query_weights) * np.fabs(postings[term][1]).max()
                )
        if (score_bounds >= 2.0**63).any():
            raise OverflowError(
                "inner products may exceed 64 bits; quantize more coarsely"
            )
        query_ids = batch["vec_id"].to_numpy()
        top_indices = [
            _select_top_k(row, vec_ids, query_id, k)
            for query_id, row in zip(query_ids, scores)
        ]
        rows = np.repeat(
            np.arange(len(top_indices)), [len(indices) for indices in top_indices]
        )
        cols = np.concatenate(top_indices)
        yield pa.record_batch(
            {
                "query_id": query_ids[rows],
                "vec_id": vec_ids[cols],
                "score": scores[rows, cols],
            }
        )


def _build_inverted_index(
    vectors: pa.ListArray,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each term that has nonzero entries, with their row indices and weights."""
    weights = vectors.flatten().to_numpy()
    rows = pc.list_parent_indices(vectors).to_numpy()
    offsets = vectors.offsets.to_numpy()
    terms = np.arange(len(weights)) - (offsets - offsets[0])[rows]
    entries = np.flatnonzero(weights)
    entries = entries[np.argsort(terms[entries], kind="stable")]
    unique_terms, starts = np.unique(terms[entries], return_index=True)
    for term, term_entries in zip(unique_terms.tolist(), np.split(entries, starts[1:])):
        yield term, (rows[term_entries], weights[term_entries])


def _accumulate_scores(
    scores: np.ndarray,
    query_rows: np.ndarray,
    query_weights: np.ndarray,
    candidate_rows: np.ndarray,
    candidate_weights: np.ndarray,
) -> None:
    """Add one term's postings, scaled by each query's weight, to `scores` in place."""
    if len(candidate_rows) * 8 < scores.shape[1]:
        scores[np.ix_(query_rows, candidate_rows)] += np.outer(
            query_weights, candidate_weights
        )
        return
    # Densify a long posting list once so that every query can add it as a contiguous array.
    dense_weights = np.zeros(scores.shape[1], np.int64)
    dense_weights[candidate_rows] = candidate_weights
    for query_row, query_weight in zip(query_rows.tolist(), query_weights.tolist()):
        scores[query_row] += query_weight * dense_weights


def _select_top_k(
    scores: np.ndarray, vec_ids: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    """Return the indices of the top `k` scores, excluding self-matches. Lower indices win ties."""
    indices = np.arange(len(scores))
    if len(scores) > k + 1:
        cutoff = np.partition(scores, -k - 1)[-k - 1]
        indices = np.append(
            np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)[: k + 1]
        )
    indices = indices[vec_ids[indices] != query_id]
    return indices[np.lexsort((indices, ~scores[indices]))[:k]]
