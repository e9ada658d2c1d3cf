"""Append-only tables written in named batches, stored in a folder or a database.

These tables export results to downstream systems. Appends are atomic and idempotent: resending a
batch, for example after a lost acknowledgement, adds no rows.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod

from paytally.operators.runs import filter_by_runs
from paytally.scratch import materialize
from paytally.sources.database import jdbc_options
from paytally.sources.warehouse import Append, Warehouse
from paytally.tables import Table

LOCATION_SETTING = "spark.paytally.location.{table}"


class BatchTable(ABC):
    @abstractmethod
    def append(self, batch: str, df: DataFrame) -> bool:
        """Append `df`, matching columns by name. Return False if `batch` already exists."""

    def scan(
        self, runs: Sequence[int] | None = None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read the stored rows, pushing any `runs` filter down to the files or the database."""
        df = self._rows()
        if runs is not None:
            df = filter_by_runs(df, runs)
        return df.select(*columns)

    @abstractmethod
    def _rows(self) -> DataFrame:
        """Return the rows of all committed batches."""


def open_table(
    spark: SparkSession, table: Table, default_location: str | None = None
) -> BatchTable:
    """Open the table at the folder or `jdbc:` URL set in `spark.paytally.location.<table>`."""
    config_key = LOCATION_SETTING.format(table=table.name)
    location = spark.conf.get(config_key, None) or default_location
    if not location:
        raise ValueError(f"set {config_key} to a folder or a JDBC URL")
    if not location.startswith("jdbc:"):
        return FolderTable(spark, table, location)
    return DatabaseTable(spark, table, jdbc_options(spark, location))


class FolderTable(BatchTable):
    def __init__(self, spark: SparkSession, table: Table, folder: str):
        self._spark = spark
        self._table = table
        self._folder = folder

    def append(self, batch: str, df: DataFrame) -> bool:
        return bool(self._store().publish(Append(self._table, df), batch=batch))

    def _rows(self) -> DataFrame:
        return self._store().read_as_stored(self._table)

    def _store(self) -> Warehouse:
        return Warehouse(self._spark, None, self._folder)


class DatabaseTable(BatchTable):
    """A batch table stored in a database through JDBC.

    Spark commits each JDBC partition separately, and again if its task is retried, so every row
    carries an attempt ID and a row ID. An attempt is committed once it is recorded in the table
    `<name>_batches`, which is written last. Readers deduplicate rows that repeat an ID.
    """

    _SHARDS = 1024

    def __init__(self, spark: SparkSession, table: Table, options: Mapping[str, str]):
        self._spark = spark
        self._table = table
        self._options = options
        self._ledger = f"{table.name}_batches"
        self._insert(self._ledger, self._receipt("", "").limit(0))
        self._insert(table.name, self._stamped(spark.range(0).select(), ""))

    def append(self, batch: str, df: DataFrame) -> bool:
        if not self._batches().filter(col("batch") == batch).isEmpty():
            return False
        attempt_id = uuid.uuid4().hex
        self._insert(self._table.name, materialize(self._stamped(df, attempt_id)))
        self._insert(self._ledger, self._receipt(batch, attempt_id))
        return True

    def _rows(self) -> DataFrame:
        shard_options = {
            "partitionColumn": "shard",
            "lowerBound": 0,
            "upperBound": self._SHARDS,
        }
        return (
            self._reader(self._table.name)
            .load(**shard_options)
            .join(self._batches(), "attempt", "left_semi")
            .distinct()
            .select(*self._table.columns)
        )

    def _batches(self) -> DataFrame:
        return self._reader(self._ledger).load(pushDownPredicate=False)

    def _stamped(self, df: DataFrame, attempt_id: str) -> DataFrame:
        return (
            self._table.conform(df)
            .withColumns(
                {"attempt": lit(attempt_id), "row_id": monotonically_increasing_id()}
            )
            .withColumn("shard", pmod(F.hash("row_id"), lit(self._SHARDS)))
        )

    def _receipt(self, batch: str, attempt_id: str) -> DataFrame:
        one_row_df = self._spark.range(1, numPartitions=1)
        return one_row_df.select(
            lit(batch).alias("batch"), lit(attempt_id).alias("attempt")
        )

    def _reader(self, table_name: str) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            **self._options, dbtable=table_name
        )

    def _insert(self, table_name: str, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._options, dbtable=table_name).save(
            mode="append"
        )
