"""A sparse linear toxicity classifier over hashed word n-grams and skip-grams.

Features are counted by label over the whole labelled sample. Those that cannot pass the L1
threshold are pruned, and the model is fitted on the executors. The few nonzero weights are
broadcast for scoring.

A long text has thousands of features, of which only one or two make it toxic. To avoid giving
weight to the others, each feature is scaled according to its log-count ratio (after Wang and
Manning, ACL 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, xxhash64

from paytally.llm.corpus import map_texts, stage, texts
from paytally.llm.ftrl import Ftrl, sigmoid
from paytally.llm.words import find_sorted, hash_words, split_batches

# Unigrams, bigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word pairs far outnumber unigrams, so scale them down to require more evidence for a weight.
PAIR_VALUE = 0.25
# Pseudo-count that smooths label counts towards the base rate, limiting rare features' influence.
PRIOR_EXAMPLES = 10
# Each feature takes up to 24 bytes to broadcast. A sample with more is rejected, never truncated.
MAX_FEATURES = 20_000_000

# The low bits of a feature hash hold its index in NGRAM_OFFSETS.
_KIND_BITS = 2
_INTERCEPT = np.zeros(1, np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model stored as sorted feature hashes and their log-odds weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a toxicity `score` from 0 to 1 for the full text of each row.

        Words are case-insensitive runs of letters and digits. A text that is null or has no words
        is scored on the intercept alone.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def score_texts(batch: pa.RecordBatch) -> Iterator[tuple]:
            features, weights = broadcast_model.value
            for doc_id, hashes in zip(
                batch["doc_id"].to_pylist(), _extract_features(batch)
            ):
                yield doc_id, float(
                    sigmoid(weights[find_sorted(features, hashes)[1]].sum())
                )

        return map_texts(texts(docs), score_texts, "doc_id long, score double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Fit a model to `labels`, which has `doc_id` and `toxic` (0 if clean).

    At most `max_examples` labels are sampled, by the hash of their id. Texts are not truncated,
    and a feature must occur in at least two toxic texts to get a weight. Raises ValueError if more
    than `MAX_FEATURES` features qualify.

    Null labels and labels for unknown documents are ignored. Documents are deduplicated by id and
    treated as toxic if any of their labels is. With no examples, the model scores every text 0.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(int(toxic) != 0)) AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    sample = stage(
        texts(docs).join(broadcast(sampled_labels), "doc_id").dropDuplicates(["doc_id"])
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if not class_counts:
        return ToxicityModel(_INTERCEPT, np.array([-np.inf]))
    features = np.union1d(_INTERCEPT, _shared_features(sample.filter("toxic = 1")))
    examples = _build_examples(sample, features)
    doc_counts = _count_features_by_label(examples, len(features))
    values = _values(
        features,
        doc_counts,
        (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2),
    )
    feature_mask = learner.can_move(values, doc_counts.max(axis=0))
    weights = (
        learner.fit(_select_features(examples, feature_mask), values[feature_mask])
        * values[feature_mask]
    )
    return ToxicityModel(features[feature_mask][weights != 0], weights[weights != 0])


def _shared_features(docs: DataFrame) -> np.ndarray:
    """Return the features that occur in at least two documents."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch_counts = np.unique(
                np.concatenate(list(_extract_features(batch))), return_counts=True
            )
            yield pa.record_batch(list(batch_counts), names=["feature", "texts"])

    counts = (
        docs.select("text")
        .mapInArrow(count_features, "feature long, texts long")
        .groupBy("feature")
    )
    shared = stage(
        counts.agg(expr("sum(texts) AS texts")).filter("texts > 1").drop("texts")
    )
    if shared.count() > MAX_FEATURES:
        raise ValueError(
            "the sample has too many features to broadcast; lower max_examples"
        )
    return shared.toArrow()["feature"].to_numpy()


def _build_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each text as `id`, `label` and `active`, its indices into `features`."""
    broadcast_features = sample.sparkSession.sparkContext.broadcast(features)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        active = (
            find_sorted(broadcast_features.value, hashes)[1].astype(np.int32)
            for hashes in _extract_features(batch)
        )
        return zip(batch["doc_id"].to_pylist(), batch["toxic"].to_pylist(), active)

    return stage(
        map_texts(sample, encode_batch, "id long, label int, active array<int>")
    )


def _count_features_by_label(examples: DataFrame, size: int) -> np.ndarray:
    """Return a (2, `size`) array of example counts by label and feature."""
    counts = examples.select("label", explode("active").alias("place")).groupBy(
        "label", "place"
    )
    labels, indices, counts = (
        c.to_numpy() for c in stage(counts.count()).toArrow().columns
    )
    doc_counts = np.zeros((2, size), np.int64)
    doc_counts[labels, indices] = counts
    return doc_counts


def _select_features(examples: DataFrame, feature_mask: np.ndarray) -> DataFrame:
    """Keep only the features selected by `feature_mask` in each example, and reindex them."""
    selected_indices = examples.sparkSession.sparkContext.broadcast(
        np.flatnonzero(feature_mask)
    )

    def reindex_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            active = [
                find_sorted(selected_indices.value, indices)[1]
                for indices in np.asarray(batch["active"])
            ]
            yield batch.set_column(2, "active", pa.array(active, pa.list_(pa.int32())))

    return stage(examples.mapInArrow(reindex_features, examples.schema))


def _extract_features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct feature hashes of each text."""
    words = hash_words(pc.utf8_lower(batch["text"]), letters_only=True)
    ngrams = [
        ((words.shingles(offsets) << _KIND_BITS | kind).view(np.int64), offsets[-1])
        for kind, offsets in enumerate(NGRAM_OFFSETS)
    ]
    for start, stop in pairwise(words.offsets.tolist()):
        doc_hashes = [
            hashes[start : max(stop - max_offset, start)]
            for hashes, max_offset in ngrams
        ]
        yield np.unique(np.concatenate([_INTERCEPT, *doc_hashes]), return_counts=True)[
            0
        ]


def _values(
    features: np.ndarray, doc_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Compute each feature's value, which grows with its log odds ratio for toxic texts.

    Features associated with clean texts get 0, so that harmless words cannot offset toxic ones.
    """
    clean, toxic = doc_counts
    odds_ratio = (toxic / toxic_rate + PRIOR_EXAMPLES) / (
        clean / (1 - toxic_rate) + PRIOR_EXAMPLES
    )
    values = (np.log(odds_ratio).clip(min=0) / 2) ** 2
    values[features % (1 << _KIND_BITS) > 0] *= PAIR_VALUE
    values[features == _INTERCEPT] = 1
    return values
