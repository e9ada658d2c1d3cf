"""Queries that run each corpus operator on a directory of Parquet tables with standard settings.

Where an operator's output is as large as its input, the query returns digests, which are enough
to compare two runs. Call the operator directly to get the texts, tokens or files.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paytally.llm.bpe import BpeTokenizer
from paytally.llm.decontamination import flag_contaminated
from paytally.llm.identifiers import KINDS
from paytally.llm.line_dedup import dedup_lines
from paytally.llm.lm_scoring import score_texts
from paytally.llm.near_dedup import near_duplicate_classes
from paytally.llm.pii import find_personal_data
from paytally.llm.source_divergence import audit_sources
from paytally.llm.substring_dedup import remove_repeated_spans
from paytally.llm.top_k import quantize, top_k
from paytally.llm.toxicity import train_toxicity_model
from paytally.llm.url_filter import filter_urls
from paytally.llm.warc import WebArchive
from paytally.scratch import new_scratch_path

TOXIC_SCORE = 0.3
# (host, path prefix, verdict)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the uncased model with end-of-word markers from `tokenizer_dir` or `$TOKENIZER_DIR`."""
    return BpeTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up every URL in the index and read its records back."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, new_scratch_path(spark, "archive"))
    return archive.fetch(archive.lookup(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word sequences and hash the remaining words."""
    deduped = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    single_spaced = (
        r"trim(regexp_replace(text, '[ \\x09-\\x0D]{2,}|[\\x09-\\x0D]', ' '))"
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({single_spaced}, 256) AS kept_sha256"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    held_out = "crc32(string(doc_id)) % 4 = 2"
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = train_toxicity_model(docs, labels.filter(f"NOT {held_out}")).score(docs)
    return scores.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {TOXIC_SCORE}D) AS predicted",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts and digest, and all spans as kind:start:end."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    annotated = find_personal_data(read_table(spark, data_dir, "documents")).documents
    return annotated.selectExpr(
        "*", "filter(spans, s -> NOT s.learned) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return (
        standard_tokenizer()
        .encode(docs, packed=True, decoded=True)
        .selectExpr(
            "doc_id",
            "length(ids) div 4 AS n_tokens",
            "sha2(ids, 256) AS ids_sha256",
            "sha2(text, 256) AS decoded_sha256",
        )
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL using `URL_RULES` or decision trees trained on them."""
    rows = ", ".join(f"struct{rule}" for rule in URL_RULES)
    rules = spark.sql(f"SELECT inline(array({rows})) AS (host, path, verdict)")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS keep")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise divergences and the 50 most distinctive terms per language and source."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out a seventh of them from training."""
    held_out = "crc32(string(doc_id)) % 7 = 2"
    scores = score_texts(read_table(spark, data_dir, "documents"), ~expr(held_out))
    return scores.selectExpr("doc_id", f"{held_out} AS held_out", "* EXCEPT (doc_id)")
