"""Scratch space for intermediate results on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from paytally.folders import Folder
from paytally.task_sizes import limit_shuffle_read_size, limit_split_size

# Folders created by `materialize` in the innermost `temporary_stages` block.
_stages: ContextVar[list[str]] = ContextVar("stages")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, below the session's `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/paytally/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to shared storage, and read it back.

    Unlike a cache, the copy survives executor loss and truncates the lineage. It also gives
    the optimizer accurate size statistics for choosing broadcast joins.
    Task size is capped, so larger inputs produce more tasks rather than larger ones.
    """
    folder = new_scratch_path(rows.sparkSession, "stage")
    _stages.get([]).append(folder)
    with limit_split_size(rows.sparkSession), limit_shuffle_read_size(
        rows.sparkSession
    ):
        return write_and_read(rows, folder)


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created inside this block.

    A job's result may read from these folders, so it must be consumed inside the block.
    """
    created_folders = []
    token = _stages.set(created_folders)
    try:
        yield
    finally:
        _stages.reset(token)
        for folder in created_folders:
            Folder(spark, folder).remove()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paytally-"))
    return sc.getCheckpointDir()
