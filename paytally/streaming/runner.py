"""Streaming file source and exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from paytally.scratch import temporary_stages
from paytally.sources.warehouse import Append, Change, Replace, Warehouse, trim_keys
from paytally.tables import Table

# Number of micro-batches between compactions, which drop an aggregate table's superseded rows.
COMPACT_EVERY = 50

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a folder of incoming Parquet files.

    Each micro-batch reads up to `files_per_batch` files. The query stops after processing all
    available files, unless `every` sets a trigger interval such as "5 minutes".
    `state_partitions` is the number of state store partitions and defaults to the session's
    shuffle partitions; it cannot change after the stream first starts.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return trim_keys(reader.parquet(self.folder), table)


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_changes: Callable[[DataFrame, int], Iterable[Change]],
    feed: Feed,
    output_mode: str = "append",
) -> None:
    """Run a streaming query, atomically committing the result of `build_changes` per micro-batch.

    Spark may replay the last batch after a restart. Each commit records its batch ID, which makes
    replays idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_batch(name, batch_id):
            # A replayed batch must still be evaluated so that the state store advances.
            batch_df.write.format("noop").save(mode="append")
        else:
            with temporary_stages(warehouse.spark):
                warehouse.publish(
                    *build_changes(batch_df, batch_id), batch=name, number=batch_id
                )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.store.path(f"_streams/{name}"))
        .trigger(
            **({"processingTime": feed.every} if feed.every else {"availableNow": True})
        )
        .foreachBatch(process_batch)
    )
    # The query copies the session config on start, so the setting can be restored immediately.
    original_partitions = warehouse.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    warehouse.spark.conf.set(
        _SHUFFLE_PARTITIONS_SETTING, feed.state_partitions or original_partitions
    )
    try:
        query = writer.start()
    finally:
        warehouse.spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


class StreamingAggregateTable:
    """The output table of a streaming aggregation. Each micro-batch writes only updated rows."""

    def __init__(self, name: str, keys: Mapping[str, str], values: Mapping[str, str]):
        self._keys = list(keys)
        self._values = list(values)
        self.table = Table(name, {**keys, **values, "batch": "bigint"})

    def maintain(
        self, aggregate_df: DataFrame, warehouse: Warehouse, feed: Feed
    ) -> DataFrame:
        """Run the streaming aggregation and return the updated table."""

        def build_changes(batch_df: DataFrame, batch_id: int) -> Sequence[Change]:
            batch_df = batch_df.withColumn("batch", lit(batch_id))
            if (batch_id + 1) % COMPACT_EVERY:
                return [Append(self.table, batch_df)]
            return [
                Replace(
                    self.table,
                    self._newest(warehouse.read(self.table).unionByName(batch_df)),
                )
            ]

        publish_batches(
            aggregate_df,
            warehouse,
            self.table.name,
            build_changes,
            feed,
            output_mode="update",
        )
        return self.read(warehouse)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(warehouse.read(self.table)).drop("batch")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_version = max_by(struct(*self._values, "batch"), "batch").alias("newest")
        return (
            versions_df.groupBy(*self._keys)
            .agg(latest_version)
            .select(*self._keys, "newest.*")
        )
