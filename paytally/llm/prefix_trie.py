"""Build a prefix trie of conversations and compute the tokens saved by sharing prefixes.

Each node is a distinct prefix of turns. Subtree aggregates use an Euler tour: every node has an
entry arc and an exit arc, the tour is ordered by list ranking, and a subtree is the range between
its root's two arcs. No step iterates level by level, so a conversation of a million turns costs no
more than a million short ones. Texts are hashed in their input partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from paytally.llm.corpus import broadcast_if_small, stage
from paytally.llm.list_ranking import rank_list, with_prefix_aggregates
from paytally.operators.ordering import number_rows, rank_within

# Maximum children joined to each replica of a parent row, and maximum ids collected per chunk.
SIBLINGS_PER_BLOCK = 64
IDS_PER_PIECE = 256


class Trie(NamedTuple):
    nodes: DataFrame
    """One row per `node`, with `conv_id` (its lowest conversation id), `depth`, `parent_conv_id`,
    `n_convs` (conversations with this prefix), `n_children`, and the subtree aggregates `n_leaves`
    and `saved_tokens` (words that need no reprocessing if each node is processed once)."""

    ends: DataFrame
    """Each `conv_id` with its terminal `node`. Identical conversations share the same node."""

    def with_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, a hash of the conversation ids ending at each node.

        Ids are sorted in ascending order and joined by commas. Hashing is sequential, so each
        node's ids are streamed into the hash in ordered chunks.
        """
        ids_expr = "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        digests = (
            self.ends.groupBy("node", expr(f"conv_id div {IDS_PER_PIECE} AS piece"))
            .agg(expr(ids_expr))
            .repartition("node")
            .sortWithinPartitions("node", "piece")
            .mapInArrow(_hash_pieces, "node binary, ends_sha256 string")
        )
        defaults = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(digests, "node", "left").fillna(defaults)


def prefix_trie(conversations: DataFrame) -> Trie:
    """Build a trie from `conv_id`, `turn`, `role` and `text`; see `digest_turns` for edge cases.

    All conversations share a root at depth 0. There is no root if there are no conversations.
    """
    return build_trie(digest_turns(conversations), conversations)


def digest_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, `digest` of role and text, and `words` count.

    Turns are ordered by `turn` with nulls first, then by role and text. A null role or text is
    treated as empty, duplicate rows count as separate turns, and rows with a null `conv_id` are
    dropped. Texts of any length are hashed and counted in full.
    """
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "struct(turn) AS place",
        *(f"nvl(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    # Include the text in the sort key only when it is needed as a tiebreaker.
    ties = stage(turns.groupBy("conv_id", "place").count().filter("count > 1"))
    hashed_turns = stage(
        turns.join(
            broadcast_if_small(ties, 64), ["conv_id", "place"], "left"
        ).selectExpr(
            "conv_id",
            "place",
            "IF(count > 1, struct(role, text), NULL) AS tie",
            "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS digest",
            r"bigint(regexp_count(text, '[^ \\x09-\\x0D]+')) AS words",
        )
    )
    ranked = rank_within(hashed_turns, ["conv_id"], ["place", "tie"], "depth")
    return stage(ranked.select("conv_id", "depth", "digest", "words"))


def build_trie(turns: DataFrame, conversations: DataFrame) -> Trie:
    """Build a trie from the output of `digest_turns`.

    `conversations` must contain every `conv_id`, including those with no turns.
    """
    visits = _build_node_visits(turns, conversations)
    nodes = _link_nodes(
        visits.groupBy("node", "parent", "depth", "words").agg(
            expr("min(conv_id) AS conv_id"), expr("count(*) AS n_convs")
        )
    )
    stat_cols = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return Trie(
        nodes.join(_subtree_sums(nodes), "number").select(
            "node", "conv_id", "depth", *stat_cols
        ),
        visits.groupBy("conv_id").agg(expr("max_by(node, depth) AS node")),
    )


def _build_node_visits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return one row per conversation prefix, keyed by the XOR of its turns' 128-bit hashes."""
    conv_ids = (
        conversations.filter("conv_id IS NOT NULL")
        .selectExpr("bigint(conv_id)")
        .distinct()
    )
    turn_hashes = turns.selectExpr(
        "conv_id",
        "depth",
        "words",
        "xxhash64(0, depth, digest) AS high",
        "xxhash64(1, depth, digest) AS low",
    ).union(conv_ids.selectExpr("*", "0L", "0L", "0L", "0L"))

    def build_key_expr(high: str, low: str) -> str:
        return f"unhex(lpad(hex({high}), 16, '0') || lpad(hex({low}), 16, '0'))"

    return stage(
        with_prefix_aggregates(
            turn_hashes, ["conv_id"], "depth", ["high", "low"], "bit_xor"
        ).selectExpr(
            "conv_id",
            "depth",
            "words",
            f"{build_key_expr('high_before ^ high', 'low_before ^ low')} AS node",
            f"IF(depth > 0, {build_key_expr('high_before', 'low_before')}, NULL) AS parent",
        )
    )


def _link_nodes(nodes: DataFrame) -> DataFrame:
    """Assign each node a `number` so siblings are consecutive, and link parents and children."""
    numbered = number_rows(nodes, ["parent", "conv_id"], "number")
    child_stats = numbered.groupBy(col("parent").alias("node")).agg(
        expr("min(number) AS first_child"), expr("count(*) AS n_children")
    )
    nodes = numbered.join(child_stats, "node", "left").fillna({"n_children": 0})
    last_child_expr = "(first_child + n_children - 1)"
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent",
        "number AS parent_number",
        "conv_id AS parent_conv_id",
        f"{last_child_expr} AS last_sibling",
        f"""explode(sequence(first_child div {SIBLINGS_PER_BLOCK},
                             {last_child_expr} div {SIBLINGS_PER_BLOCK})) AS block""",
    )
    return stage(
        nodes.selectExpr("*", f"number div {SIBLINGS_PER_BLOCK} AS block")
        .join(parents, ["parent", "block"], "left")
        .drop("parent", "block")
    )


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Compute `n_leaves` and `saved_tokens` for each subtree using an Euler tour.

    Node n has entry arc 2n, which carries the node's own values, and exit arc 2n + 1.
    """
    arcs = nodes.selectExpr(
        "conv_id AS near",
        """stack(2,
            2 * number, nvl(2 * first_child, 2 * number + 1),
                bigint(n_children = 0), (n_convs - 1) * words,
            2 * number + 1, IF(number < last_sibling, 2 * number + 2, 2 * parent_number + 1), 0L, 0L
        ) AS (id, next, leaves, saved)""",
    )
    tour = stage(arcs.select("id", "leaves", "saved").join(rank_list(arcs), "id"))
    range_sum_template = "sum(IF(id % 2 = 1, {0}_before, -{0}_before))"
    return (
        with_prefix_aggregates(tour, [], "position", ["leaves", "saved"])
        .groupBy(expr("id div 2 AS number"))
        .agg(
            expr(range_sum_template.format("leaves")).alias("n_leaves"),
            expr(range_sum_template.format("saved")).alias("saved_tokens"),
        )
    )


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digests() -> Iterator[dict]:
        rows = (
            row
            for b in batches
            for row in zip(b["node"].to_pylist(), b["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(chunks)[1].encode())
            for _, ids in chunks:
                hasher.update(f",{ids}".encode())
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(compute_digests(), 10_000)
    )
