"""Prefix trie tests. All chat turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest

from paytally.llm import list_ranking
from paytally.llm import prefix_trie as tries
from paytally.llm.list_ranking import rank_list
from paytally.llm.prefix_trie import build_trie, digest_turns, prefix_trie
from tests.llm.support import make_df

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(rows, turnless=()):
    turns_by_id = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in members if node]
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if paths[conv_id] == node
        )
        yield (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum(
                (len(members[n]) - 1) * len(n[-1][1].encode().split())
                for n in subtree
                if n
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def collect_trie_rows(trie):
    return sorted(map(tuple, trie.with_digests().drop("node").collect()))


def test_trie_matches_reference(spark, rng, many_blocks, monkeypatch):
    monkeypatch.setattr(list_ranking, "SEGMENTS_PER_CHUNK", 200)
    monkeypatch.setattr(tries, "SIBLINGS_PER_BLOCK", 2)
    monkeypatch.setattr(tries, "IDS_PER_PIECE", 4)
    texts = ["hello there", "yes", "no\tno\nno", " ", "", None]
    rows = [
        (conv_id, *map(rng.choice, ([turn * 10, turn, None], ["user", None], texts)))
        for conv_id in range(-30, 60)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [(conv_id, 0, "user", "the same") for conv_id in range(95, 135)]
    rows += [
        (conv_id, turn, "bot", "on and on")
        for conv_id in (200, 2**62)
        for turn in range(40)
    ]
    rows += [
        (300, 0, "ab", "c"),
        (301, 0, "a", "bc"),
        (None, 0, "user", "nobody's"),
        *rows[:10],
    ]
    rows += [
        (n, 0, "user", "word " * 200_000 + suffix)
        for n, suffix in enumerate("aab", 400)
    ]
    rng.shuffle(rows)
    assert collect_trie_rows(
        prefix_trie(make_df(spark, rows, CONVERSATION_SCHEMA))
    ) == sorted(reference_trie(rows))


def test_conversations_without_turns_end_at_root(spark):
    conversations_df = make_df(spark, [(7,), (5,), (7,)], "conv_id long")
    trie = build_trie(
        digest_turns(make_df(spark, [], CONVERSATION_SCHEMA)), conversations_df
    )
    assert collect_trie_rows(trie) == list(reference_trie([], turnless=[5, 7]))


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_rows(prefix_trie(make_df(spark, [], CONVERSATION_SCHEMA))) == []


def test_rank_list_handles_random_locality_hints(spark, rng, monkeypatch):
    monkeypatch.setattr(list_ranking, "SEGMENTS_PER_CHUNK", 100)
    ids = rng.sample(range(10**12), 700)
    rows = [
        (node_id, next_id, rng.random())
        for node_id, next_id in zip(ids, [*ids[1:], None])
    ]
    ranked_df = rank_list(make_df(spark, rows, "id long, next long, near double"))
    assert dict(ranked_df.collect()) == {
        node_id: position for position, node_id in enumerate(ids)
    }


def test_rank_list_rejects_multiple_lists(spark):
    rows = [(1, 2, 0), (2, None, 0), (3, None, 0)]
    with pytest.raises(ValueError, match="2 lists"):
        rank_list(make_df(spark, rows, "id long, next long, near long"))
