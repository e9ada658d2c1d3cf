from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paytally.llm import corpus, passages, substring_dedup
from paytally.llm.substring_dedup import remove_repeated_spans
from paytally.llm.suffix_automaton import build_automaton
from tests.llm.support import collect_by_id, documents, generate_text


def find_duplicate_positions(sequences: list[list], width: int) -> list[set[int]]:
    windows = [
        [tuple(s[i : i + width]) for i in range(len(s) - width + 1)] for s in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    return [
        {
            i + k
            for i, window in enumerate(seq_windows)
            if counts[window] > 1
            for k in range(width)
        }
        for seq_windows in windows
    ]


@pytest.fixture(params=["broadcast", "routed"])
def either_way(request, monkeypatch):
    if request.param == "routed":
        monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 200)
        monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_SHARDS", 0)
        monkeypatch.setattr(passages, "MAX_ANCHOR_USES", 6)
        monkeypatch.setattr(passages, "PAGE_WORDS", 16)


@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from("abc"), max_size=14), st.integers(1, 2))
    ),
    st.integers(1, 5),
)
def test_automaton_spans_match_brute_force(shard, width):
    automaton = build_automaton(shard)
    sequences = [words for words, copies in shard for _ in range(copies)]
    for words, expected in zip(sequences, find_duplicate_positions(sequences, width)):
        spans = automaton.repeated_spans(words, width)
        assert [i for span in spans for i in range(*span)] == sorted(expected)


@pytest.mark.parametrize("width", [9, 35])
def test_removed_words_match_brute_force(spark, rng, either_way, width):
    shared = [
        generate_text(rng, size)
        for size in (width // 2, width - 1, width, width + 1, 3 * width)
    ]
    texts = [
        rng.choice([" ", "\n", "\t \x0b"]).join(
            rng.choice([*shared, generate_text(rng, rng.randrange(40))])
            for _ in range(rng.randrange(6))
        )
        for _ in range(60)
    ]
    texts += [
        "la " * width,
        "lo " * (width + 1),
        "tick tock " * width,
        "no break " * 40,
    ]
    texts += [
        " ".join(rng.choices("ab", k=300)),
        f"{generate_text(rng, 30_000)} {shared[-1]}",
    ]
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, enumerate(texts)), width)
    )
    sequences = [text.encode().split() for text in texts]
    for doc_id, (words, removed) in enumerate(
        zip(sequences, find_duplicate_positions(sequences, width))
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for span in row.spans for i in range(*span)] == sorted(removed)
        assert row.text.encode().split() == [
            w for i, w in enumerate(words) if i not in removed
        ]


def test_handles_nulls_blank_text_and_duplicate_ids(spark, either_way):
    rows = [(1, "x\ny a b c\tz\n"), (2, "a b c"), (3, None), (4, " "), (None, "a b c")]
    rows += [(5, "p q r"), (5, "p q r"), (6, "a b c"), (6, "its own words")]
    result = remove_repeated_spans(documents(spark, rows), 3).drop("spans")
    assert sorted(map(tuple, result.collect()), key=str) == [
        (1, "x\ny z\n", 6, 3),
        (2, "", 3, 3),
        (3, "", 0, 0),
        (4, " ", 0, 0),
        (5, "", 3, 3),
        (5, "", 3, 3),
        (6, "", 3, 3),
        (6, "its own words", 3, 0),
        (None, "a b c", 3, 0),
    ]


def test_frequent_phrase_does_not_cause_partition_skew(spark, rng):
    phrase = generate_text(rng, 30)
    rows = [
        (n, f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}")
        for n in range(3_000)
    ]
    docs = documents(spark, rows).selectExpr("doc_id", "0L AS version", "text")
    candidates = passages.find_candidate_passages(docs, 35)
    sizes = [row[1] for row in candidates.groupBy("home").count().collect()]
    assert max(sizes, default=0) <= 2 * passages.MAX_ANCHOR_USES


def test_spans_are_broadcast_below_size_limit_and_shuffled_above(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_SHARDS", 0)
    docs = documents(spark, [(1, "x a b c"), (2, "a b c y"), (3, "z")])
    for limit, expect_shuffle in [(corpus.MAX_BROADCAST_BYTES, False), (0, True)]:
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", limit)
        result = remove_repeated_spans(docs, 3)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange hashpartitioning" in plan) == expect_shuffle
        assert sorted(row.text for row in result.collect()) == ["x ", "y", "z"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
