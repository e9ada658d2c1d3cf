import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from paytally.llm import ftrl, queries, toxicity
from paytally.llm.ftrl import Ftrl
from paytally.llm.toxicity import train_toxicity_model
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    make_df,
    add_conflicting_columns,
)

EXAMPLE_SCHEMA = "id long, label int, active array<int>"


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, toxic int")
    )


def test_two_ftrl_updates_match_manual_calculation(spark):
    learner = Ftrl(alpha=1, beta=1, l1=0.2, l2=0, epochs=2)
    first_weight = (0.5 - 0.2) / (1 + 0.5)
    gradient = 1 / (1 + np.exp(-first_weight)) - 1
    sqrt_n = np.hypot(0.5, gradient)
    z = -0.5 + gradient - (sqrt_n - 0.5) * first_weight
    weights = learner.fit(
        make_df(spark, [(0, 1, [0, 1])], EXAMPLE_SCHEMA), np.array([1.0, 0.1, 1.0])
    )
    assert weights.tolist() == [pytest.approx((-z - 0.2) / (1 + sqrt_n)), 0, 0]


def test_ftrl_matches_dense_reference_implementation(spark, rng):
    values = np.array([rng.random() ** 4 for _ in range(40)])
    active_indices = [rng.sample(range(40), 5) for _ in range(120)]
    rows = [
        (n, int(min(active) < 4), active) for n, active in enumerate(active_indices)
    ]
    examples = make_df(spark, rows, EXAMPLE_SCHEMA)
    learner = Ftrl(epochs=2)
    z, n = np.zeros(40), np.zeros(40)

    def compute_weights():
        rate = learner.alpha / (learner.beta + np.sqrt(n))
        regularized = (np.sign(z) * learner.l1 - z) / (1 / rate + learner.l2)
        return np.where(abs(z) <= learner.l1, 0, regularized)

    for epoch in range(2):
        for row in examples.orderBy(xxhash64("id", lit(epoch))).collect():
            x = values * np.isin(np.arange(40), row.active)
            w = compute_weights()
            gradient = (1 / (1 + np.exp(-x @ w)) - row.label) * x
            z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / learner.alpha * w
            n += gradient**2
    assert learner.fit(examples, values) == pytest.approx(compute_weights())
    by_label = (
        sum((active for _, y, active in rows if y == label), []) for label in (0, 1)
    )
    feature_counts = [np.bincount(active, minlength=40) for active in by_label]
    prunable = ~learner.can_move(values, np.maximum(*feature_counts))
    assert prunable.any() and not compute_weights()[prunable].any()


def test_learns_toxic_word_occurring_once_per_shard(spark, rng, monkeypatch):
    monkeypatch.setattr(ftrl, "EXAMPLES_PER_SHARD", 20)
    min_id_per_shard = spark.range(200).groupBy(pmod(F.hash("id"), 10)).min("id")
    toxic_ids = {doc_id for _, doc_id in min_id_per_shard.collect()}
    # "zork" is a synthetic toxic word.
    rows = [
        (n, f"{generate_text(rng, 20)} {'zork' * (n in toxic_ids or n == 200)}")
        for n in range(202)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, ((n, int(n in toxic_ids)) for n in range(200)))
    scores = collect_by_id(train_toxicity_model(docs, labels).score(docs))
    assert scores[200].score > 0.8 and scores[201].score < 0.05


def test_prefers_toxic_label_caps_examples_and_rejects_excess_features(
    spark, monkeypatch
):
    docs = documents(spark, ((n, "the same words") for n in range(30)))
    conflicting_labels = make_labels_df(
        spark, ((n, label) for n in range(30) for label in (0, 1))
    )
    captured = []
    monkeypatch.setattr(
        Ftrl, "fit", lambda _, df, values: captured.extend(df.collect()) or values
    )
    train_toxicity_model(docs, conflicting_labels, max_examples=7)
    assert [row.label for row in captured] == [1] * 7
    monkeypatch.setattr(toxicity, "MAX_FEATURES", 3)
    with pytest.raises(ValueError, match="too many features"):
        train_toxicity_model(docs, conflicting_labels)


def test_learns_sparse_model_of_unigrams_and_skip_grams(spark, rng, monkeypatch):
    monkeypatch.setattr(ftrl, "EXAMPLES_PER_SHARD", 300)
    # Synthetic toxic patterns: "zork", and "you ... grue" in that order only.
    phrases = {
        "Zork!": 1,
        "you {} grue": 1,
        "grue {} you": 0,
        "you {}": 0,
        "{} grue": 0,
    }
    sampled = rng.choices(list(phrases), k=1_500)
    texts = [
        f"{generate_text(rng, 15)} {phrase.format(generate_text(rng, 1))} {generate_text(rng, 9)}"
        for phrase in sampled
    ]
    docs = documents(
        spark, [*enumerate(texts), (-1, f"{generate_text(rng, 50_000)},ZORK")]
    )
    model = train_toxicity_model(
        docs, make_labels_df(spark, enumerate(map(phrases.get, sampled[:1_200])))
    )
    scores = collect_by_id(model.score(docs))
    assert len(model.features) < 30
    assert all(
        (scores[n].score >= 0.3) == phrases[sampled[n]] for n in range(1_200, 1_500)
    )
    assert scores[-1].score > 0.9


def test_detects_rare_toxic_words_in_long_documents(spark, rng):
    # Each synthetic toxic word appears in six training documents, among 300 neutral words.
    neutral_words = generate_text(rng, 2_000).split()
    toxic_words = [f"zork{n}" for n in range(20)]
    suffixes = [*toxic_words, *[""] * 100] * 8
    texts = [" ".join([*rng.choices(neutral_words, k=300), word]) for word in suffixes]
    docs = documents(spark, enumerate(texts))
    labels = make_labels_df(
        spark, enumerate(int(bool(word)) for word in suffixes[:720])
    )
    scores = collect_by_id(train_toxicity_model(docs, labels).score(docs))
    assert all(
        (scores[n].score >= 0.3) == bool(suffixes[n]) for n in range(720, len(suffixes))
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, label):
    docs = documents(
        spark, enumerate(["some words", "some more words", "others", None])
    )
    model = train_toxicity_model(docs, make_labels_df(spark, [(0, label), (1, label)]))
    assert {round(row.score) for row in model.score(docs).collect()} == {label}


def test_handles_nulls_blank_text_and_duplicate_ids(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "plain words"),
        (4, "plain words"),
        (None, "words"),
    ]
    label_rows = [(1, 0), (4, 0), (4, 0), (2, None), (None, 1), (99, 1)]
    docs = documents(spark, rows)
    scores = (
        train_toxicity_model(docs, make_labels_df(spark, label_rows))
        .score(docs)
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= row.score < 0.5 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "words")])
    model = train_toxicity_model(docs, make_labels_df(spark, []))
    assert [row.score for row in model.score(docs).collect()] == [0]
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    predictions = (
        queries.toxicity(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(predictions.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.01
