"""Helpers that keep per-task memory usage bounded regardless of table size.

Spark sizes tasks by compressed bytes, but sorts and aggregations hold uncompressed rows. Payroll
data is so repetitive that it is about 30 times larger in memory than in Parquet.
"""

from __future__ import annotations

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from paytally.session import overriding

BYTES_PER_TASK = 16 << 20
BYTES_PER_ROW_GROUP = 2 << 20
ROWS_PER_TASK = 250_000


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each task's file scan to `BYTES_PER_TASK`, or one row group if larger."""
    return _cap_size_setting(spark, "spark.sql.files.maxPartitionBytes")


def limit_shuffle_read_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the target size of coalesced shuffle partitions at `BYTES_PER_TASK`."""
    return _cap_size_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def get_row_group_options(spark: SparkSession) -> dict[str, int]:
    """Return Parquet write options that cap the row group size so files can be split across tasks.

    Each row group is read by a single task and holds millions of rows at the default size.
    A smaller size configured on the session takes precedence.
    """
    configured_bytes = spark.conf.get("parquet.block.size", str(BYTES_PER_ROW_GROUP))
    return {"parquet.block.size": min(int(configured_bytes), BYTES_PER_ROW_GROUP)}


def estimate_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to stay within `ROWS_PER_TASK` and use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / ROWS_PER_TASK))


def _cap_size_setting(
    spark: SparkSession, setting: str
) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size setting at `BYTES_PER_TASK`, preserving any smaller value."""
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    configured_bytes = int(size) << 10 * "bkmgtp".index(unit or "b")
    return overriding(
        spark,
        {} if configured_bytes < BYTES_PER_TASK else {setting: str(BYTES_PER_TASK)},
    )
