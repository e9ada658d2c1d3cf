"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paytally.llm.corpus import arrow_schema
from paytally.llm.words import to_record_batch

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "words",
    "line",
    "key",
    "score",
    "n",
    "class_id",
    "spans",
    "size",
    "host",
    "rank",
]
CONFLICTING_COLUMNS += [
    "source_no",
    "term",
    "count",
    "depth",
    "node",
    "place",
    "block",
    "teaches",
    "digest",
]
CONFLICTING_COLUMNS += ["version"]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns to expose name collisions."""
    return add_conflicting_columns(
        spark.createDataFrame(pa.table(to_record_batch(list(rows), arrow_schema(ddl))))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=6)) for _ in range(num_words)
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
