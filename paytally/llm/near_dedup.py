"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Documents with identical vectors are deduplicated first. The rest are bucketed by LSH signature
band, and two documents in a bucket are linked if their exact similarity meets the threshold.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paytally.llm.bucket_links import find_connected_components
from paytally.llm.corpus import broadcast_if_small, stage, texts
from paytally.llm.tf_idf import TfIdf, Vector
from paytally.llm.weighted_minhash import WeightedSampler, compute_band_keys
from paytally.operators.joins import lookup


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    samples_per_band: int = 6,
    rare_share: float = 0.001,
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the lowest id in its connected component.

    See `TfIdf` for shingle weighting. With the default bands, a pair shares a bucket with
    probability 0.998 at similarity 0.8, and 0.9999 at 0.85. Pairs below the threshold are never
    linked directly.

    Texts shorter than a shingle are grouped only if they have the same words, so null and empty
    texts form one class. Rows with the same `doc_id` produce one output row, and rows with a null
    `doc_id` are dropped. Long texts are not truncated.
    """
    docs = texts(docs).filter("doc_id IS NOT NULL")
    tf_idf = TfIdf(docs, shingle_words, rare_share)
    sampler = WeightedSampler(bands * samples_per_band)

    def compute_signature(vector: Vector) -> tuple:
        digest = xxhash.xxh3_128_digest(b"".join(vector.pack()))
        return (
            digest,
            len(vector.shingles),
            compute_band_keys(sampler.sample(vector), bands),
        )

    signatures = stage(
        tf_idf.describe(
            docs, compute_signature, "digest binary, size int, bands array<long>"
        )
    )
    unique_docs = stage(
        signatures.groupBy("digest").agg(
            expr("min(doc_id) AS doc_id"),
            expr("first(size) AS size"),
            expr("first(bands) AS bands"),
        )
    )
    members = stage(_assign_buckets(unique_docs))
    candidate_ids = broadcast_if_small(
        stage(members.select("doc_id").distinct()), row_bytes=32
    )
    candidates = docs.join(candidate_ids, "doc_id").dropDuplicates(["doc_id"])
    vectors = stage(
        tf_idf.describe(candidates, Vector.pack, "shingles binary, weights binary")
    )
    components = find_connected_components(members, vectors, threshold)
    classes = unique_docs.join(components, expr("doc_id = node"), "left").selectExpr(
        "digest", "nvl(root, doc_id) AS class_id"
    )
    return (
        lookup(signatures.select("doc_id", "digest"), classes, ["digest"], "inner")
        .groupBy("doc_id")
        .agg(expr("min(class_id) AS class_id"))
    )


def _assign_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the members of each multi-document `bucket`, with its lowest id as `leader`."""
    entries = unique_docs.selectExpr("explode(bands) AS bucket", "doc_id", "size")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(expr("min(doc_id) AS leader"), expr("count(*) AS n"))
        .filter("n > 1")
    )
    return lookup(entries, shared_buckets.drop("n"), ["bucket"], "inner")
