import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from paytally.llm import key_totals, lm_scoring, queries, words
from paytally.llm.lm_scoring import LanguageModel, score_texts
from paytally.scratch import temporary_stages
from tests.llm.support import documents

EDGE, UNSEEN = object(), object()


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), EDGE]


class ReferenceModel:
    """Recursive reference implementation of interpolated absolute discounting."""

    def __init__(self, texts, order, min_count, discount=0.75):
        self.order = order
        self.min_count = min_count
        self.discount = discount
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][word] += 1
        self.words = self.following[()]

    def events(self, text):
        tokens = [EDGE, *tokenize_text(text)]
        for pos in range(1, len(tokens)):
            yield tuple(tokens[max(pos - self.order + 1, 0) : pos]), tokens[pos]

    def chance(self, context, word):
        if not context:
            return (self.words[word] + 1) / (self.words.total() + len(self.words) + 1)
        backoff_prob = self.chance(context[1:], word)
        counts = self.following.get(context)
        if not counts:
            return backoff_prob
        discounted = {
            token: n - self.discount
            for token, n in counts.items()
            if n >= self.min_count
        }
        return (
            discounted.get(word, 0)
            + (counts.total() - sum(discounted.values())) * backoff_prob
        ) / counts.total()

    def row(self, doc_id, text):
        ngram_counts = Counter(self.events(text))
        return (
            doc_id,
            ngram_counts.total(),
            sum(word in self.words for word in tokenize_text(text)),
            self.words.total(),
            sum(
                n * math.log10(self.chance((), word))
                for (_, word), n in ngram_counts.items()
            ),
            sum(
                n * math.log10(self.chance(*ngram)) for ngram, n in ngram_counts.items()
            ),
        )


@pytest.fixture
def rows(rng):
    """Generate synthetic texts from a small vocabulary so that n-grams of every order repeat."""
    vocabulary = ["the", "The", "cat", "sat,", "É", "é", "a b", *"mnopq"]
    generated = [
        (
            n,
            rng.choice(" \t\n").join(
                rng.choices(vocabulary, range(12, 0, -1), k=n % 37)
            ),
        )
        for n in range(120)
    ]
    edge_cases = [
        (200, None),
        (201, " \r\n"),
        (204, "never seen before"),
        (205, "the cat sat, " * 30_000),
    ]
    return generated + generated[40:50] + edge_cases


@pytest.mark.parametrize(
    "order, min_count, block", [(3, 2, 150), (4, 1, 10**6), (1, 2, 900)]
)
def test_scores_match_reference_model(
    spark, rows, monkeypatch, order, min_count, block
):
    monkeypatch.setattr(words, "BATCH_BYTES", 300)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", block)
    reference = ReferenceModel([text for n, text in rows if n % 4], order, min_count)
    scores_df = score_texts(
        documents(spark, rows), expr("doc_id % 4 > 0"), order, 0.75, min_count
    )
    expected = sorted(reference.row(*row) for row in rows)
    assert sorted(map(tuple, scores_df.collect())) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize("order, min_count, block", [(3, 2, 150), (1, 2, 900)])
def test_saved_model_matches_reference_on_new_texts(
    spark, rows, monkeypatch, tmp_path, order, min_count, block
):
    monkeypatch.setattr(words, "BATCH_BYTES", 300)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", block)
    training_rows = [row for row in rows if row[0] % 4]
    with temporary_stages(spark):
        LanguageModel.fit(
            documents(spark, training_rows), str(tmp_path), order, 0.75, min_count
        )
    scores_df = LanguageModel(spark, str(tmp_path)).score(documents(spark, rows))
    reference = ReferenceModel([text for _, text in training_rows], order, min_count)
    expected = sorted(reference.row(*row) for row in rows)
    assert sorted(map(tuple, scores_df.collect())) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_single_shard_model_scores_large_corpus_in_parallel(
    spark, rows, monkeypatch, tmp_path
):
    text = "the cat sat, the cat"
    model = LanguageModel.fit(documents(spark, [(1, text)]), str(tmp_path))
    monkeypatch.setattr(words, "BATCH_BYTES", 300)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", 300)
    shard_counts = []

    def look_up_spy(*args):
        lookup_df = key_totals.look_up(*args)
        shard_counts.append(lookup_df.select("shard").distinct().count())
        return lookup_df

    monkeypatch.setattr(lm_scoring, "look_up", look_up_spy)
    actual = sorted(map(tuple, model.score(documents(spark, rows)).collect()))
    expected = sorted(ReferenceModel([text], 3, 2).row(*row) for row in rows)
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]
    assert model.summary.shards == 1 and min(shard_counts) > 2


def test_empty_model_scores_zero_and_cannot_be_overwritten(spark, tmp_path):
    model = LanguageModel.fit(documents(spark, []), str(tmp_path), order=2)
    scores_df = model.score(documents(spark, [(None, "a b"), (1, None)]))
    assert set(scores_df.collect()) == {(None, 3, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0)}
    assert model.score(documents(spark, [])).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        LanguageModel.fit(documents(spark, [(1, "words")]), str(tmp_path))


def test_reference_probabilities_sum_to_one(rows):
    reference = ReferenceModel([text for _, text in rows], order=3, min_count=2)
    for context in list(reference.following)[:40]:
        probabilities = (
            reference.chance(context, word) for word in [*reference.words, UNSEEN]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_null_ids_are_scored_and_empty_training_set_scores_zero(spark):
    scores_df = score_texts(
        documents(spark, [(None, "a b"), (1, "")]), expr("doc_id > 5")
    )
    assert set(scores_df.collect()) == {(None, 3, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0)}


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, [])).collect() == []


def test_context_improves_held_out_likelihood(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]
