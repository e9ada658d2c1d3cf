import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from paytally.llm import bucket_links, tf_idf
from paytally.llm.near_dedup import near_duplicate_classes
from paytally.llm.tf_idf import TfIdf, Vector
from paytally.llm.weighted_minhash import WeightedSampler, weighted_jaccard
from tests.llm.support import collect_by_id, documents, generate_text

MANY_BANDS = {"bands": 60, "rare_share": 0.1}


def reference_vectors(texts: list[str], rare_share: float) -> list[dict]:
    term_freqs = []
    for text in texts:
        words = text.lower().split()
        term_freqs.append(
            Counter(
                tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
            )
        )
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    min_doc_freq = max(rare_share * len(texts), 1)
    return [
        {
            shingle: n
            * round(
                1024
                * (1 + math.log(len(texts) / max(doc_freqs[shingle], min_doc_freq)))
            )
            for shingle, n in counts.items()
        }
        for counts in term_freqs
    ]


def brute_force(texts: list[str], rare_share: float) -> dict[int, int]:
    vectors, class_ids = reference_vectors(texts, rare_share), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(vectors), 2):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if intersection / (sum(a.values()) + sum(b.values()) - intersection) >= 0.8:
            low, high = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return dict(enumerate(class_ids))


def replace_random_words(rng, text: str, num_replacements: int) -> str:
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(1)
    shingles = np.sort(rng.integers(-(2**63), 2**63, size))
    a, b = (
        Vector(shingles, rng.integers(1, 9_000, size).astype(np.float32))
        for _ in range(2)
    )
    subset = Vector(shingles[::2], a.weights[::2])
    sampler = WeightedSampler(6_000)
    (exact,) = weighted_jaccard([a], [b, subset, a])
    assert exact[0] == pytest.approx(
        np.minimum(a.weights, b.weights).sum() / np.maximum(a.weights, b.weights).sum()
    )
    collision_rates = [
        np.mean(sampler.sample(a) == sampler.sample(other)) for other in (b, subset, a)
    ]
    assert collision_rates == pytest.approx(exact, abs=0.025)


@pytest.mark.parametrize("broadcast_shingles", [-1, 10**6])
def test_tf_idf_weights_match_reference(spark, rng, monkeypatch, broadcast_shingles):
    monkeypatch.setattr(tf_idf, "MAX_BROADCAST_SHINGLES", broadcast_shingles)
    monkeypatch.setattr(tf_idf, "TASKS_PER_SUM", 2)
    phrases = [generate_text(rng, 7) for _ in range(12)]
    texts = [" ".join(rng.choices(phrases, range(1, 13), k=3)) for _ in range(80)] + [
        "",
        "a b",
    ]
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text")
    weights_df = TfIdf(docs_df, rare_share=0.05).describe(
        docs_df,
        lambda vector: (sorted(vector.weights.tolist()),),
        "weights array<double>",
    )
    assert {
        doc_id: row.weights for doc_id, row in collect_by_id(weights_df).items()
    } == {
        doc_id: sorted(vector.values())
        for doc_id, vector in enumerate(reference_vectors(texts, 0.05))
    }


@pytest.mark.parametrize(
    "tile_shingles, options", [(150, MANY_BANDS), (200_000, MANY_BANDS), (200_000, {})]
)
def test_duplicate_classes_match_brute_force(
    spark, rng, monkeypatch, tile_shingles, options
):
    monkeypatch.setattr(bucket_links, "TILE_SHINGLES", tile_shingles)
    texts = [generate_text(rng, rng.randrange(60, 200)) for _ in range(25)]
    for _ in range(150):
        texts.append(
            replace_random_words(rng, rng.choice(texts[20:]), rng.randrange(5))
        )
    rng.shuffle(texts)
    classes_df = near_duplicate_classes(documents(spark, enumerate(texts)), **options)
    expected = brute_force(texts, options.get("rare_share", 0.001))
    assert 25 < len(set(expected.values())) < 150
    assert dict(classes_df.collect()) == expected


def test_large_bucket_just_below_threshold_avoids_all_pairs_comparison(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(bucket_links, "TILE_SHINGLES", 2_000)
    probe_ids = set()
    original_tiles = bucket_links._tiles

    def tiles_spy(members):
        probe_ids.update(collect_by_id(members.filter("is_probe").select("doc_id")))
        return original_tiles(members)

    monkeypatch.setattr(bucket_links, "_tiles", tiles_spy)
    prefix = generate_text(rng, 100)
    suffix = generate_text(rng, 100)
    texts = [f"{prefix} form-{n} {suffix}" for n in range(1_500)]
    texts.append(f"{texts[700]} signed")
    classes_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert dict(classes_df.filter("doc_id != class_id").collect()) == {1_500: 700}
    assert len(probe_ids) <= 25


def test_handles_edge_case_rows(spark, rng):
    long_text = generate_text(rng, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Two words"),
        (4, "two  WORDS\n"),
        (5, "two"),
        (5, "two"),
    ]
    rows += [
        (None, "two"),
        (-7, long_text),
        (2**62, replace_random_words(rng, long_text, 50)),
    ]
    assert sorted(
        map(tuple, near_duplicate_classes(documents(spark, rows)).collect())
    ) == [
        (-7, -7),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 5),
        (2**62, -7),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
