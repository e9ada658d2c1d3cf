"""PII detection tests. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paytally.llm import queries
from paytally.llm.identifiers import (
    find_base_spans,
    extract_context_patterns,
    find_mentions,
)
from paytally.llm.pattern_counts import count_occurrences
from paytally.llm.pii import find_personal_data
from tests.llm.support import collect_by_id, documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-_+ (é٣0",
    "a",
    "b.c",
    "@x.y",
    "25",
    "256",
    ".1.2",
    "4111 1111",
    "11111111",
    "+1",
]


def is_valid(kind: str, text: str) -> bool:
    digits = [int(char) for char in reversed(re.sub("[^0-9]", "", text))]
    luhn_sum = sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][d] if n % 2 else d for n, d in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def reference_bootstrap(texts: list[str]) -> tuple[dict, dict]:
    """Map patterns and instances to (confidence, kind), iterating until no instance is added."""
    known, contexts = {}, defaultdict(list)
    for text in texts:
        for kind, start, end in find_mentions(text):
            if kind:
                known[text[start:end].lower()] = 1.0, kind
            for pattern in extract_context_patterns(text, start, end):
                contexts[pattern].append(text[start:end].lower())
    normalized_text = "\n".join(
        " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""]) for text in texts
    )

    def count_matches(pattern: str) -> int:
        return len(
            re.findall(
                f" (?={pattern.strip('_ ').replace('_', '[^ ]+')} )", normalized_text
            )
        )

    graph = {
        p: set(mentions)
        for p, mentions in contexts.items()
        if len(mentions) >= 0.05 * count_matches(p)
    }
    while True:
        patterns, prev_count = {}, len(known)
        for pattern, instances in graph.items():
            evidence = Counter()
            for confidence, kind in (
                known[instance] for instance in instances if instance in known
            ):
                evidence[kind] += confidence / (len(instances) + 3)
            if (total := evidence.total()) >= 0.6:
                [(kind, top_score)] = evidence.most_common(1)
                patterns[pattern] = total, (
                    kind if 3 * top_score >= 2 * total else "other"
                )
        for pattern, vote in patterns.items():
            known |= {
                instance: max(known.get(instance, vote), vote)
                for instance in graph[pattern]
            }
        if len(known) == prev_count:
            return patterns, known


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == reference_spans(text)


def test_long_character_runs_are_fully_scanned():
    text = " ".join(["a" * 300_000, "7" * 300_000, "0" * 9_000 + "1.2.3.4", "x@y.z"])
    assert [kind for kind, _, _ in find_mentions(text) if kind] == ["email", "ip"]


def test_bootstrap_iteratively_learns_new_formats_and_patterns(spark, rng):
    texts = [f"Call me at +1 555 010 {n:04}" for n in range(60)]
    texts += [f"call me at (555) 020-{n:04}" for n in range(14)]
    texts += [f"hotline (555) 020-{n:04}" for n in range(14)]
    texts += ["hotline 555.030.0001", "call me at noon", "invoice 555-040-0001"]
    texts += ["invoice +1 555 010 0001"] * 50
    texts = [
        f"{generate_text(rng, 4)} {text} {generate_text(rng, 4)}" for text in texts
    ]
    docs_df = documents(spark, enumerate(texts))

    def collect_learned_mentions(result) -> set[str]:
        return {
            (span.kind, texts[row.doc_id][span.start : span.end])
            for row in result.documents.collect()
            for span in row.spans
            if span.learned
        }

    first_iteration = {("phone", f"(555) 020-{n:04}") for n in range(14)}
    assert (
        collect_learned_mentions(find_personal_data(docs_df, max_iterations=1))
        == first_iteration
    )
    result = find_personal_data(docs_df)
    assert collect_learned_mentions(result) == first_iteration | {
        ("phone", "555.030.0001")
    }
    assert set(collect_by_id(result.patterns, "pattern")) == {
        "at _",
        "me at _",
        "call me at _",
        "hotline _",
    }


def test_bootstrap_converges_to_reference_fixpoint(spark, rng):
    phones = [f"+1 555 010 {n:04}" for n in range(60)]
    emails = [f"u{n}@mail.example" for n in range(12)]
    codes = [f"ZX-{n:05}" for n in range(50)]
    # The first three cues reach the confidence threshold in turn, each after the previous is learned.
    cues = {
        "call me at": phones + codes[:14],
        "hotline": phones[:20] + codes[:20],
        "pager": phones[:14] + codes[14:23],
        "contact": phones[:12] + emails + codes[23:26],
        "invoice": phones[:3] + codes[22:],
    }
    texts = [
        f"{generate_text(rng, 3)} {cue} {value} {generate_text(rng, 2)}"
        for cue in cues
        for value in cues[cue]
    ]
    expected_patterns, expected_instances = reference_bootstrap(texts)
    assert "pager _" in expected_patterns and "invoice _" not in expected_patterns

    def with_approx_confidence(votes: dict) -> dict:
        return {
            key: (pytest.approx(confidence), kind)
            for key, (confidence, kind) in votes.items()
        }

    result = find_personal_data(documents(spark, enumerate(texts)), max_iterations=10)
    actual_patterns = {
        row.pattern: (row.confidence, row.kind) for row in result.patterns.collect()
    }
    assert actual_patterns == with_approx_confidence(expected_patterns)
    assert with_approx_confidence(expected_instances) == {
        texts[row.doc_id][span.start : span.end].lower(): (span.confidence, span.kind)
        for row in result.documents.collect()
        for span in row.spans
    }


def test_short_and_long_texts_sharing_a_doc_id_get_separate_spans(spark, rng):
    long_text = f"{generate_text(rng, 50_000)} contact ZX-99120"
    rows = [(n, f"contact 10.0.0.{n}") for n in range(1, 30)]
    rows += [(0, long_text), (0, "contact ZX-1234"), (0, "nothing personal")]
    result_df = find_personal_data(documents(spark, rows)).documents.filter(
        "doc_id = 0"
    )
    assert sorted([span[1:3] for span in row.spans] for row in result_df.collect()) == [
        [],
        [(8, 15)],
        [(len(long_text) - 8, len(long_text))],
    ]


def test_learns_mixed_kind_cue_but_not_common_word(spark, rng):
    seeds = [f"u{n}@mail.example" if n % 2 else f"10.0.0.{n}" for n in range(30)]
    texts = [
        "Contact: ZX-99120",
        "the ORDER-7731",
        " ".join(f"the {generate_text(rng, 1)}" for _ in range(900)),
    ]
    texts += [f"{cue} {seed}" for cue in ("Contact:", "the") for seed in seeds]
    result = find_personal_data(documents(spark, enumerate(texts)))
    docs_by_id = collect_by_id(result.documents)
    assert [span[:4] for span in docs_by_id[0].spans] == [
        ("other", 9, 17, True)
    ] and not docs_by_id[1].spans
    assert set(collect_by_id(result.patterns, "pattern")) == {"contact _"}


def test_pattern_occurrences_are_counted_within_document_boundaries(spark):
    docs_df = documents(spark, [(1, "A b, c a x c a"), (2, "b c")]).select("text")
    expected = {"a _": 3, "a b _": 1, "_ b c": 2, "a b c _": 1, "a _ c": 2, "z _": 0}
    patterns_df = spark.createDataFrame(
        [(pattern,) for pattern in expected], "pattern string"
    )
    assert dict(count_occurrences(docs_df, patterns_df).collect()) == expected


def test_handles_edge_case_rows(spark):
    text = "😀 +44 20 7946 0000, 10.0.0.1 a@b.example 4111-1111-1111-1111"
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    actual = find_personal_data(documents(spark, rows)).documents.collect()
    spans = [("email", 29, 40), ("ip", 20, 28), ("card", 41, 60), ("phone", 2, 18)]
    assert sorted(
        ((row.doc_id, [span[:3] for span in row.spans]) for row in actual), key=str
    ) == [
        (1, spans),
        (1, spans),
        (2, []),
        (3, []),
        (None, spans),
    ]
    assert find_personal_data(documents(spark, [])).documents.collect() == []


def test_sample_digests_match_reference(spark, sample_dir):
    actual = collect_by_id(queries.personal_data(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        spans = [":".join(map(str, span)) for span in reference_spans(doc.text)]
        row = actual[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
