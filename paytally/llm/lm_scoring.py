"""Score texts with a backoff n-gram model trained on the corpus itself.

The model grows with the corpus, so it is never loaded onto a single machine. Texts are grouped into
blocks with a bounded number of tokens. Each block sends its distinct n-grams with their training
counts and receives their global counts. A second exchange returns how much of each context's count
is assigned to its arcs. The block then compiles only the states and arcs that its own texts can
reach, and scores the texts with that automaton.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, nvl

from paytally.llm.backoff_automaton import BackoffAutomaton, arc_counts
from paytally.llm.corpus import shuffle_partitions, stage, step_settings
from paytally.llm.key_totals import (
    MESSAGE_SCHEMA,
    reply_with_totals,
    count_keys,
    look_up,
    build_count_messages,
    aggregate_totals,
    unpack_totals,
)
from paytally.llm.ngrams import NgramTable, TokenSequence
from paytally.llm.words import (
    chunk_by_size,
    hash_words,
    reuse_freed_memory,
    split_batches,
)
from paytally.scratch import write_and_read

TOKENS_PER_BLOCK = 1_000_000
KEYS_PER_SHARD = 1_000_000
# At this shard size, six-byte keys collide for one n-gram in 280 million. Words use all eight.
NGRAM_KEY_BYTES = 6

_BLOCK_SCHEMA = """doc_ids array<long>, teaches array<boolean>, tokens long, train_tokens long,
             vocabulary binary, codes binary"""
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    learn_from: Column | bool = True,
    order: int = 3,
    discount: float = 0.75,
    min_count: int = 2,
) -> DataFrame:
    """Compute each text's log10 probability under a model trained on rows matching `learn_from`.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
    Each output row has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` from add-one smoothed unigrams, and `score` from n-grams of up to `order` tokens
    that back off to those unigrams. N-grams seen fewer than `min_count` times only add to the
    backoff mass, so a text is not rewarded for being in the training set. Words and n-grams are
    represented as 64-bit hashes.

    A null or empty text is a single end-of-text token. Duplicate rows are each counted and scored,
    and rows where `learn_from` is null are excluded from training. With no training data, all
    scores are 0. A very long text gets its own block and is not truncated. Empty input returns no
    rows.
    """
    exact_discount = _validate_and_get_discount(order, discount, min_count)
    blocks = _TokenBlocks.of(docs, learn_from)
    model = _BlockModel(order, exact_discount, blocks.tasks())
    counts = _exchange_counts(blocks, model, min_count)
    shard_vocab_sizes = counts[-1].select("shard", "positive").distinct()
    vocab_size = shard_vocab_sizes.agg(expr("nvl(sum(positive), 0)")).first()[0]
    arcs = blocks.with_replies(counts, model.offer_arcs, MESSAGE_SCHEMA)
    arc_totals = [reply_with_totals(arcs, model.shards)] if order > 1 else []
    return _score_blocks(
        blocks, model, counts + arc_totals, blocks.train_tokens, vocab_size
    )


class LanguageModel:
    """The `score_texts` model, trained once and persisted to a shared folder for later scoring.

    It stores the sharded arc counts and how much of each state's count is assigned to its arcs.
    Scoring reads no training text and loads at most one model shard at a time per task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Load a model saved by `fit`. Fails if fitting did not complete."""
        self.summary = spark.read.parquet(f"{folder}/summary").first()
        self._totals = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/totals")
        self._model = _BlockModel(
            self.summary.order, Fraction(self.summary.discount), self.summary.shards
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        discount: float = 0.75,
        min_count: int = 2,
    ) -> LanguageModel:
        """Train on all `docs` as `score_texts` does, saving to a folder with no existing model."""
        spark = docs.sparkSession
        exact_discount = _validate_and_get_discount(order, discount, min_count)
        blocks = _TokenBlocks.of(docs, learn_from=True)
        model = _BlockModel(order, exact_discount, blocks.tasks())

        def write_totals(
            topic: int, messages: DataFrame, at_least: int = 1
        ) -> DataFrame:
            totals = aggregate_totals(messages, model.shards, at_least).drop("topic")
            with step_settings(spark):
                return write_and_read(totals, f"{folder}/totals/topic={topic}")

        unigram_totals = write_totals(1, blocks.offers(model, 1))
        for length in range(2, order + 1):
            write_totals(length, blocks.offers(model, length), min_count)
        if order > 1:
            counts = _exchange_counts(blocks, model, min_count)
            arcs = stage(blocks.with_replies(counts, model.offer_arcs, MESSAGE_SCHEMA))
            for length in range(1, order):
                write_totals(-length, arcs.filter(col("topic") == -length))
        summary = {
            "order": order,
            "discount": str(exact_discount),
            "min_count": min_count,
            "shards": model.shards,
            "train_tokens": blocks.train_tokens,
            "vocabulary": count_keys(unigram_totals),
        }
        columns = (lit(value).alias(name) for name, value in summary.items())
        spark.range(1, numPartitions=1).select(*columns).write.parquet(
            f"{folder}/summary"
        )
        return cls(spark, folder)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score `docs` as `score_texts` scores held-out rows, with the same edge-case handling."""
        blocks = _TokenBlocks.of(docs, learn_from=False)
        model = self._model
        replicas = math.ceil(blocks.tasks() / model.shards)

        def fetch_totals(messages: DataFrame, topic_filter: str) -> DataFrame:
            return look_up(
                messages, self._totals.filter(topic_filter), model.shards, replicas
            )

        lengths = range(1, model.order + 1)
        counts = [
            fetch_totals(blocks.offers(model, length), f"topic = {length}")
            for length in lengths
        ]
        states = blocks.with_replies(counts, model.offer_states, MESSAGE_SCHEMA)
        arc_totals = [fetch_totals(states, "topic < 0")] if model.order > 1 else []
        return _score_blocks(
            blocks,
            model,
            counts + arc_totals,
            self.summary.train_tokens,
            self.summary.vocabulary,
        )


def _validate_and_get_discount(order: int, discount: float, min_count: int) -> Fraction:
    exact_discount = Fraction(discount).limit_denominator(100)
    if order < 1 or min_count < 1 or not 0 < exact_discount < min_count:
        raise ValueError(
            "order and min_count must be positive, and discount between 0 and that"
        )
    return exact_discount


def _exchange_counts(
    blocks: _TokenBlocks, model: _BlockModel, min_count: int
) -> list[DataFrame]:
    """Exchange counts one n-gram length at a time, longest first, to limit peak shuffle storage."""
    return [
        reply_with_totals(
            blocks.offers(model, length),
            model.shards,
            at_least=min_count if length > 1 else 0,
        )
        for length in range(model.order, 0, -1)
    ]


def _score_blocks(
    blocks: _TokenBlocks,
    model: _BlockModel,
    replies: list[DataFrame],
    train_tokens: int,
    vocabulary: int,
) -> DataFrame:
    score_block = partial(model.score, smoothed_tokens=train_tokens + vocabulary + 1)
    return stage(blocks.with_replies(replies, score_block, _SCORE_SCHEMA)).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


@dataclass(frozen=True)
class _TokenBlocks:
    """A tokenized corpus, materialized as one row per block."""

    rows: DataFrame
    count: int
    tokens: int
    train_tokens: int

    @classmethod
    def of(cls, docs: DataFrame, learn_from: Column | bool) -> _TokenBlocks:
        texts = docs.select(
            expr("bigint(doc_id) AS doc_id"),
            nvl(lit(learn_from), lit(False)).alias("teaches"),
            expr("nvl(string(text), '') AS text"),
        )
        blocks = texts.mapInArrow(_split_into_blocks, _BLOCK_SCHEMA)
        rows = stage(blocks.withColumn("block", monotonically_increasing_id()))
        sizes = rows.selectExpr(
            "count(*)", "nvl(sum(tokens), 0)", "nvl(sum(train_tokens), 0)"
        )
        return cls(rows, *sizes.first())

    def tasks(self) -> int:
        """Return the number of tasks to partition the blocks' keys across."""
        parallelism = min(self.count, shuffle_partitions(self.rows))
        return max(math.ceil(self.tokens / KEYS_PER_SHARD), parallelism, 1)

    def offers(self, model: _BlockModel, length: int) -> DataFrame:
        return self.rows.mapInArrow(
            partial(model.offer_counts, length=length), MESSAGE_SCHEMA
        )

    def with_replies(
        self, replies: list[DataFrame], func: Callable, schema: str
    ) -> DataFrame:
        block_groups, reply_groups = (
            df.repartition(max(self.count, 1), "block").groupBy("block")
            for df in (self.rows, reduce(DataFrame.union, replies))
        )
        return block_groups.cogroup(reply_groups).applyInArrow(
            lambda block, received: func(block, received), schema
        )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reuse_freed_memory()
    tokenized = (
        (batch.drop_columns("text"), hash_words(pc.ascii_lower(batch["text"])))
        for batch in split_batches(batches)
    )
    for block in chunk_by_size(
        tokenized, lambda part: len(part[0]) + len(part[1].hashes), TOKENS_PER_BLOCK
    ):
        docs, words = zip(*block)
        docs = pa.concat_batches(docs)
        tokens = TokenSequence.of(words)
        vocabulary, codes = tokens.pack()
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "teaches": pa.ListArray.from_arrays([0, len(docs)], docs["teaches"]),
                "tokens": [len(tokens.codes)],
                "train_tokens": [tokens.lengths()[np.asarray(docs["teaches"])].sum()],
                "vocabulary": [vocabulary],
                "codes": [codes],
            }
        )


def _unpack_token_sequence(block: pa.Table | pa.RecordBatch) -> TokenSequence:
    reuse_freed_memory()
    return TokenSequence.unpack(
        *(block[name][0].as_py() for name in ("vocabulary", "codes", "tokens"))
    )


@dataclass(frozen=True)
class _BlockModel:
    """Per-block executor logic. Topic n holds n-gram counts, and topic -n their arc totals."""

    order: int
    discount: Fraction
    shards: int

    def offer_counts(
        self, batches: Iterator[pa.RecordBatch], length: int
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            key_counts = _unpack_token_sequence(block).count(
                length, np.asarray(block["teaches"][0].values)
            )
            yield from self._offer(block, length, *key_counts).to_batches()

    def offer_arcs(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        messages = []
        for length, (contexts, ngrams) in enumerate(
            pairwise(self._grams(_unpack_token_sequence(block), replies)), 1
        ):
            counts = arc_counts(ngrams, len(contexts.keys), self.discount)[
                contexts.is_state
            ]
            messages.append(
                self._offer(block, -length, contexts.keys[contexts.is_state], counts)
            )
        return pa.concat_tables(messages)

    def offer_states(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Like `offer_arcs`, but with zero counts, to look up totals without changing them."""
        states = (
            table.keys[table.is_state]
            for table in self._grams(_unpack_token_sequence(block), replies)[:-1]
        )
        return pa.concat_tables(
            self._offer(block, -length, keys, np.zeros(len(keys), np.int64))
            for length, keys in enumerate(states, 1)
        )

    def score(
        self, block: pa.Table, replies: pa.Table, smoothed_tokens: int
    ) -> pa.Table:
        tokens = _unpack_token_sequence(block)
        ngram_tables = self._grams(tokens, replies)
        counts = ngram_tables[0].totals.counts
        arc_totals = [
            unpack_totals(replies, -length).counts for length in range(1, self.order)
        ]
        unigram_probs = (counts + 1) / smoothed_tokens
        automaton = BackoffAutomaton.compile(
            ngram_tables, arc_totals, unigram_probs, self.discount
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": tokens.lengths(),
                "n_known": tokens.per_text((counts > 0).astype(np.int64)[tokens.codes]),
                "base_score": tokens.per_text(np.log10(unigram_probs)[tokens.codes]),
                "score": tokens.per_text(automaton.traverse(tokens.codes)),
            }
        )

    def _grams(self, tokens: TokenSequence, replies: pa.Table) -> list[NgramTable]:
        return tokens.grams(
            [unpack_totals(replies, length) for length in range(1, self.order + 1)]
        )

    def _offer(
        self,
        block: pa.Table | pa.RecordBatch,
        topic: int,
        keys: np.ndarray,
        values: np.ndarray,
    ) -> pa.Table:
        key_bytes = NGRAM_KEY_BYTES if abs(topic) > 1 else 8
        return build_count_messages(
            block["block"][0].as_py(), topic, keys, values, self.shards, key_bytes
        )
