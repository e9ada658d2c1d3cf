"""Shared operator helpers for normalizing a corpus and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally.llm.words import BATCH_BYTES, to_record_batch, split_batches
from paytally.scratch import materialize
from paytally.session import overriding

MAX_BROADCAST_BYTES = 64 << 20

_STEP_SETTINGS = {
    # Clean up shuffle files so a multi-step job only needs local disk for its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process this much text at a time, so larger batches would only waste buffer memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")


def text_version(docs: DataFrame) -> Column:
    """Return a hash expression that distinguishes different texts with the same `doc_id`.

    If no id is duplicated it is the constant 0, which takes almost no space in shuffles and files.
    """
    duplicate_ids = (
        docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    )
    return expr("0L" if duplicate_ids.isEmpty() else "xxhash64(nvl(string(text), ''))")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and read them back."""
    with step_settings(rows.sparkSession):
        return materialize(rows)


def step_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily override the session config to reduce disk and memory use during writes.

    While active, the overrides apply to all threads using the session, but do not affect results.
    Jobs that need isolation from them can run in `spark.newSession()`.
    """
    return overriding(spark, _STEP_SETTINGS)


def broadcast_if_small(
    rows: DataFrame, row_bytes: int | str, otherwise: str | None = None
) -> DataFrame:
    """Add a broadcast hint if the sum of `row_bytes` (a number or SQL) is within the limit.

    Without a broadcast the join shuffles both sides, often including all of the text. Spark
    estimates exploded rows at the size of their source and may still auto-broadcast them; pass a
    fallback join hint as `otherwise` to prevent that.
    """
    total_bytes = rows.agg(expr(f"sum({row_bytes})")).first()[0] or 0
    if total_bytes <= MAX_BROADCAST_BYTES:
        return broadcast(rows)
    return rows.hint(otherwise) if otherwise else rows


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows so that AQE does not coalesce them by size."""
    return rows.repartition(shuffle_partitions(rows), *keys)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    docs: DataFrame, make_rows: Callable[[pa.RecordBatch], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply `make_rows` to batches of bounded `text` size, producing rows with the schema `ddl`."""
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield to_record_batch(list(make_rows(batch)), schema)

    return docs.mapInArrow(map_batches, ddl)
