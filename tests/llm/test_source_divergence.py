import re
from collections import Counter, defaultdict

import pytest

from paytally.llm import postings, words
from paytally.llm.source_divergence import FIXED_POINT_SCALE, audit_sources
from tests.llm.support import make_df

DOCUMENT_SCHEMA = "lang string, source string, text string"


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def reference_audit(rows, min_documents, top_terms):
    term_freqs = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        term_freqs[lang or "", source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_probs(lang, counts):
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        smoothed_total = sum(counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + FIXED_POINT_SCALE * (counts[term] + 5) // smoothed_total
            for term in vocabulary
        }

    for (lang, source), counts in term_freqs.items():
        peers = {
            name: peer_counts
            for (peer_lang, name), peer_counts in term_freqs.items()
            if peer_lang == lang
        }
        probs, baseline = compute_probs(lang, counts), compute_probs(
            lang, sum(peers.values(), Counter())
        )
        pairs = [
            (
                -sum(
                    abs(probs[term] - prob)
                    for term, prob in compute_probs(lang, peer_counts).items()
                ),
                name,
            )
            for name, peer_counts in peers.items()
            if name != source
        ]
        overrepresented = [
            (baseline[t] - probs[t], t)
            for t in probs
            if counts[t] and probs[t] > baseline[t]
        ]
        for part, items in (
            ("pair", sorted(pairs)),
            ("term", sorted(overrepresented)[:top_terms]),
        ):
            for rank, (negated_score, item) in enumerate(items, start=1):
                yield lang, source, part, item, -negated_score, rank


@pytest.fixture
def rows(rng):
    """Generate skewed synthetic texts (a third from one source) plus edge-case rows."""
    vocabulary = [
        *"a B c Ab aB É é İ 😀 x1y _z_  ".split(" "),
        *(f"w{c}" * 2 for c in "defghijk"),
    ]
    generated = [
        (
            rng.choice(["en", "de", "en us", None]),
            rng.choice(["hot"] * 3 + ["a", "b", "é", "Z", "", None]),
            " ".join(
                rng.choices(vocabulary[: rng.randint(3, 20)], k=rng.randint(0, 30))
            ),
        )
        for _ in range(300)
    ]
    edge_cases = [
        ("en", "mute", None),
        ("en", "digits", "1 2.3"),
        ("xx", "a", "rare"),
        ("xx", "b", ""),
    ]
    tied_rows = [("tie", source, "p q r") for source in "stu" for _ in range(4)]
    return [
        *generated,
        *generated[:20],
        *edge_cases,
        *tied_rows,
        ("solo", "a", "a"),
        ("de", "long", "c Ab, " * 100_000),
    ]


@pytest.mark.parametrize("scarce_memory", [False, True])
def test_audit_matches_dense_reference(spark, rows, monkeypatch, scarce_memory):
    if scarce_memory:
        monkeypatch.setattr(words, "BATCH_BYTES", 600)
        monkeypatch.setattr(postings, "BLOCK_BYTES", 3_000)
        monkeypatch.setattr(postings, "PAGE_POSTINGS", 4)
        monkeypatch.setattr(postings, "RUNS_PER_MERGE", 4)
    audit_df = audit_sources(
        make_df(spark, rows, DOCUMENT_SCHEMA), min_documents=9, top_terms=3
    )
    assert sorted(map(tuple, audit_df.collect())) == sorted(reference_audit(rows, 9, 3))


def test_document_frequency_is_aggregated_across_runs(spark, monkeypatch):
    monkeypatch.setattr(words, "BATCH_BYTES", 1)
    monkeypatch.setattr(postings, "BLOCK_BYTES", 1)
    rows = [("en", n % 2, "often often" + " seldom" * (n < 2)) for n in range(5)]
    docs_df = spark.createDataFrame(rows, "lang string, source_no int, text string")
    assert postings.term_frequencies(docs_df, 3).collect() == [
        ("en", "often", 5, [0, 1], [6, 4])
    ]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
