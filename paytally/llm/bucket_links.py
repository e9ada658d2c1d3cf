"""Cluster bucket members whose exact weighted Jaccard similarity meets a threshold.

Buckets are neither capped nor expanded into all pairs. Instead, selected members (*probes*) are
compared with their whole bucket in bounded-size tiles, each of which emits only a spanning forest:

1. Probe with the leader. This resolves a group of true near-duplicates in linear time.
2. If the bucket is still oversized, compute the weight of the shingles unique to each member. Prune
   members with too much unique weight to match anything, and probe with the one that has the least.
3. Any edge that could still merge two components has an endpoint outside the bucket's largest
   component and an endpoint with few unique shingles. Probe with the smaller of these two sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from paytally.llm.corpus import arrow_schema, stage
from paytally.llm.tf_idf import Vector
from paytally.llm.weighted_minhash import weighted_jaccard
from paytally.llm.words import to_record_batch, split_batches
from paytally.operators.components import connected_components
from paytally.operators.joins import lookup

# Each side of a tile has about this many shingles, or one document if that is longer.
TILE_SHINGLES = 200_000


def find_connected_components(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked document as `node`, with the lowest id in its component as `root`.

    `members` has `bucket`, `leader`, `doc_id` and `size`; `vectors` has their packed vectors.
    """

    def merge_components(roots: DataFrame, flagged_members: DataFrame) -> DataFrame:
        edges = stage(_find_similarity_edges(flagged_members, vectors, threshold))
        return (
            roots if edges.isEmpty() else connected_components(roots.unionByName(edges))
        )

    empty_roots = members.selectExpr("doc_id AS node", "leader AS root").limit(0)
    roots = merge_components(
        empty_roots, members.selectExpr("*", "doc_id = leader AS is_probe")
    )
    unresolved = stage(
        _with_probes_outside_largest_class(members.filter("doc_id != leader"), roots)
    )
    oversized = unresolved.filter(col("probing") > TILE_SHINGLES)
    if not oversized.isEmpty():
        oversized_vectors = vectors.join(
            oversized.select("doc_id").distinct(), "doc_id"
        )
        candidates = stage(
            oversized.join(_compute_slack(oversized_vectors, threshold), "doc_id")
        )
        hubs = candidates.groupBy("bucket").agg(
            expr("max(struct(slack, doc_id)).doc_id AS hub")
        )
        with_hubs = lookup(candidates, hubs, ["bucket"]).withColumn(
            "is_probe", expr("doc_id = hub")
        )
        roots = merge_components(roots, with_hubs)
        oversized = _with_minimal_probes(
            stage(_with_probes_outside_largest_class(candidates, roots))
        )
        unresolved = stage(
            unresolved.filter(col("probing") <= TILE_SHINGLES).union(
                oversized.select(unresolved.columns)
            )
        )
    return merge_components(roots, unresolved)


def _with_probes_outside_largest_class(
    members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Keep buckets with multiple components and flag members outside the largest one as probes.

    The `probing` column is the total shingle count of the bucket's probes.
    """
    with_components = (
        members.drop("probing", "is_probe")
        .join(roots, expr("doc_id = node"), "left")
        .selectExpr("* EXCEPT (node, root)", "nvl(root, doc_id) AS class_id")
    )
    unresolved_buckets = (
        with_components.groupBy("bucket", "class_id")
        .agg(expr("sum(size) AS n"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(n, class_id)) AS largest"),
            expr("sum(n) - max(n) AS probing"),
        )
        .filter("probing > 0")
    )
    return lookup(with_components, unresolved_buckets, ["bucket"], "inner").selectExpr(
        "* EXCEPT (class_id, largest)", "class_id != largest.class_id AS is_probe"
    )


def _compute_slack(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the `slack` of each document with enough shared weight to reach the threshold.

    The slacks of any matching pair sum to >= 0, because the weight two documents have in common is
    at most the mean of the weights that each shares with any other document.
    """

    def explode_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, by="shingles"):
            shingles, weights = zip(*map(_unpack, batch.to_pylist()))
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, shingles)))
            columns = [doc_ids, np.concatenate(shingles), np.concatenate(weights)]
            yield pa.record_batch(columns, names=["doc_id", "shingle", "weight"])

    weights = vectors.mapInArrow(
        explode_vectors, "doc_id long, shingle long, weight float"
    )
    unique_shingles = (
        weights.groupBy("shingle")
        .agg(
            *map(expr, ["count(*) AS n", "min(doc_id) AS doc_id", "min(weight) AS own"])
        )
        .filter("n = 1")
    )
    # Add half a unit of weight as a tolerance for rounding error.
    slack_expr = (
        f"(1 + {threshold}D) * (total - own) / 2 - {threshold}D * total + 0.5 AS slack"
    )
    return (
        weights.unionByName(unique_shingles, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(expr("sum(weight) AS total"), expr("nvl(sum(own), 0) AS own"))
        .filter(f"(total - own) / total >= {threshold}D")
        .selectExpr("doc_id", slack_expr)
    )


def _with_minimal_probes(oversized: DataFrame) -> DataFrame:
    with_slack = oversized.groupBy("bucket").agg(
        expr("sum(IF(slack >= 0, size, 0)) AS with_slack")
    )
    is_probe = expr("IF(with_slack < probing, slack >= 0, is_probe)")
    return lookup(oversized, with_slack, ["bucket"]).withColumn("is_probe", is_probe)


def _tiles(members: DataFrame) -> DataFrame:
    """Pair blocks of `probes` and `others` so that each probe is compared with its whole bucket."""
    block_counts = members.groupBy("bucket").agg(
        expr(f"ceil(sum(IF(is_probe, size, 0)) / {TILE_SHINGLES}) AS probe_blocks"),
        expr(f"ceil(sum(size) / {TILE_SHINGLES}) AS other_blocks"),
    )
    with_counts = lookup(members, block_counts, ["bucket"], "inner")
    probes = (
        with_counts.filter("is_probe")
        .groupBy("bucket", "other_blocks", expr("pmod(xxhash64(doc_id), probe_blocks)"))
        .agg(expr("sort_array(collect_set(doc_id)) AS probes"))
        .selectExpr(
            "bucket", "probes", "explode(sequence(0, other_blocks - 1)) AS block"
        )
    )
    others = with_counts.groupBy(
        "bucket", expr("pmod(xxhash64(doc_id), other_blocks) AS block")
    ).agg(expr("sort_array(collect_set(doc_id)) AS others"))
    return (
        probes.join(others, ["bucket", "block"]).select("probes", "others").distinct()
    )


def _find_similarity_edges(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (`node`, `root`) connecting each probe to all similar members of its bucket."""
    ddl = "node long, root long"
    schema = arrow_schema(ddl)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for tile in batch["tile"]
                for edge in _spanning_forest_edges(tile.as_py(), threshold)
            ]
            yield to_record_batch(edges, schema)

    return (
        _tiles(members)
        .selectExpr(
            "md5(to_json(struct(probes, others))) AS tile_id",
            """inline(transform(probes, id -> struct(id AS doc_id, true AS is_probe))
                      || transform(others, id -> struct(id AS doc_id, false AS is_probe)))""",
        )
        .join(vectors, "doc_id")
        .groupBy("tile_id")
        .agg(expr("collect_list(struct(doc_id, is_probe, shingles, weights)) AS tile"))
        .select("tile")
        .mapInArrow(verify_tiles, ddl)
    )


def _spanning_forest_edges(
    tile: list[dict], threshold: float
) -> Iterator[tuple[int, int]]:
    probes, others = (
        [doc for doc in tile if doc["is_probe"] == side] for side in (True, False)
    )
    doc_ids, indices = np.unique(
        [doc["doc_id"] for doc in probes + others], return_inverse=True
    )
    component_ids = doc_ids.copy()
    scores = weighted_jaccard(list(map(_unpack, probes)), list(map(_unpack, others)))
    for probe_index, similarity in zip(indices, scores):
        matched = component_ids[indices[len(probes) :][similarity >= threshold]]
        root, *merged = sorted({int(component_ids[probe_index]), *matched.tolist()})
        if merged:
            component_ids[np.isin(component_ids, merged)] = root
            yield from ((node, root) for node in merged)


def _unpack(member: dict) -> Vector:
    return Vector.unpack(member["shingles"], member["weights"])
