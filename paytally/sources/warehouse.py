"""Payroll data stored as partitioned Parquet tables with atomic commits.

The opening (initial) tables are stored in `data_dir` as `<table>.parquet` and are never modified.
A job writes new partitions `<table>/write_id=.../<column>=...` under `store_dir`, then commits a
small manifest that lists the current partitions of every table. Readers use only the latest
manifest, so a job that fails midway has published nothing and can safely be rerun.

Each table is read as a single scan, so Spark can prune partitions from either a filter or a join.
Writes are clustered by partition into files of `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
Row groups are small, so even a single-file partition is processed in parallel.

A job reads the snapshot taken when it opened the warehouse. Jobs that modify different tables,
such as a stream and a load, may run concurrently. If two modify the same table, the later commit
is rejected.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from paytally.folders import Folder
from paytally.functions.text import trim_whitespace_sql
from paytally.scratch import new_scratch_path
from paytally.session import overriding, limit_codegen_method_size, run_concurrently
from paytally.slicing import HashPartitioning, Partitioning
from paytally.sources.manifest import TableSnapshot, Manifest, slice_of, version_of
from paytally.tables import PADDED_KEYS, Table
from paytally.task_sizes import get_row_group_options, limit_split_size

# Each partition opens a file, which takes longer than writing a small one. So coalesce small
# partitions only down to one task per core; by default, Spark would give one task 1 MB of them.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
# Stream a task's rows to one open file per partition, instead of buffering and sorting them first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Append:
    """Append rows to a table, overwriting any partitions whose IDs are in `replacing`.

    Rows already `clustered` by partition, for example after a sort, are written without a shuffle.
    """

    table: Table
    rows: DataFrame
    replacing: Sequence[int] = ()
    clustered: bool = False


@dataclass(frozen=True)
class Replace:
    """Overwrite a whole table with `rows`, optionally changing its number of hash `buckets`."""

    table: Table
    rows: DataFrame
    clustered: bool = False
    buckets: int | None = None


@dataclass(frozen=True)
class StagedWrite:
    """A change that has been written to the store but not yet published."""

    change: Append | Replace
    partitions: list[str]
    _scan: Callable[[Table, Sequence[str]], DataFrame]

    @property
    def rows(self) -> DataFrame:
        return self._scan(self.change.table, self.partitions)

    def applied_to(self, snapshot: TableSnapshot) -> TableSnapshot:
        if isinstance(self.change, Replace):
            return TableSnapshot(
                self.partitions, buckets=self.change.buckets or snapshot.buckets
            )
        return snapshot.extended(self.partitions, self.change.replacing)


Change = Append | Replace | StagedWrite


@dataclass(frozen=True)
class _PublishedRows(Mapping):
    """The rows written by a commit, keyed by table. Files are listed lazily on access."""

    _partitions: Mapping[Table, list[str]]
    _scan: Callable[[Table, Sequence[str]], DataFrame]

    def __getitem__(self, table: Table) -> DataFrame:
        return self._scan(table, self._partitions[table])

    def __iter__(self) -> Iterator[Table]:
        return iter(self._partitions)

    def __len__(self) -> int:
        return len(self._partitions)


class ConcurrentModificationError(RuntimeError):
    """Another job has published to a table that this job was about to modify. Rerun this job."""


class Warehouse:
    """The tables in `data_dir`, with all changes published to `store_dir` applied.

    Without `store_dir`, changes go to a new scratch folder, giving a full dry run that does not
    affect later jobs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, store_dir: str | None = None
    ):
        self.spark = spark
        self._opening = Folder(spark, data_dir) if data_dir else None
        if self._opening and not self._opening.holds("."):
            raise FileNotFoundError(data_dir)
        self.store = Folder(spark, store_dir or new_scratch_path(spark, "rehearsal"))
        # This job's snapshot, and the latest manifest it has seen in the store.
        self._manifest = self._newest = Manifest.newest(self.store)
        self._remembered: dict[str, int] = {}
        self._listed = cache(self._list)

    def read(
        self, table: Table, partition_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read like `read_as_stored`, but trim padded key columns, as the operators expect."""
        return trim_keys(self.read_as_stored(table, partition_ids), table)

    def read_as_stored(
        self, table: Table, partition_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table's current rows unmodified. A table that was never written is empty.

        If sorted `partition_ids` are given, only those partitions are listed and read.
        """
        snapshot = self._contents(table)
        partitions = (
            snapshot.partitions
            if partition_ids is None
            else snapshot.of_slices(partition_ids)
        )
        outdated = set(snapshot.outdated)
        if (
            not snapshot.has_opening_rows
            or partition_ids is not None
            and outdated.issuperset(partition_ids)
        ):
            return self._scan(table, partitions)
        path = self._opening.path(f"{table.name}.parquet")
        opening_df = self.spark.read.schema(table.ddl).parquet(path)
        partitioning = self.slicing(table)
        if partition_ids is not None:
            opening_df = opening_df.filter(
                f"{partitioning.bounds(partition_ids)} AND {partitioning.holds(partition_ids)}"
            )
        if outdated:
            opening_df = opening_df.filter(
                f"{partitioning.number} IS NULL OR NOT {partitioning.holds(snapshot.outdated)}"
            )
        # Dynamic partition pruning applies to a union only if the partitioned scan comes first.
        return (
            self._scan(table, partitions).union(opening_df)
            if partitions
            else opening_df
        )

    def slicing(self, table: Table) -> Partitioning | None:
        """Return the table's partitioning scheme in this store."""
        snapshot = self._manifest.tables.get(table.name)
        return (
            table.slicing.into(snapshot.buckets)
            if snapshot and snapshot.buckets
            else table.slicing
        )

    def is_partitioned(self, table: Table) -> bool:
        """Return whether the table has stored partitions, so that pruning can skip files."""
        return bool(self._contents(table).partitions)

    def version(self, table: Table) -> int:
        """Return the table's version, which increases with every write. Opening rows have 0."""
        return max(map(version_of, self._contents(table).partitions), default=0)

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the current rows that were written or rewritten after `version`."""
        if version < 0:
            return self.read(table)
        paths = [
            path
            for path in self._contents(table).partitions
            if version_of(path) > version
        ]
        return trim_keys(self._scan(table, paths), table)

    def has_table(self, table: Table) -> bool:
        snapshot = self._contents(table)
        return snapshot.has_opening_rows or bool(snapshot.partitions)

    def has_batch(self, batch: str, number: int = 0) -> bool:
        return self.last_number(batch) >= number

    def last_number(self, batch: str) -> int:
        """Return the highest sequence number published under `batch`, or -1 if there is none."""
        return self._manifest.batches.get(batch, -1)

    def remember(self, batch_numbers: Mapping[str, int]) -> None:
        """Stage sequence numbers for the next commit, after which `last_number` returns them."""
        self._remembered |= batch_numbers

    def new_output(self, name: str) -> str:
        """Return a unique folder path for non-table output, such as a report or a model."""
        return self.store.path(f"{name}/{uuid.uuid4().hex}")

    def output(self, name: str) -> str:
        """Return the folder most recently published under `name`."""
        return self.store.path(self._manifest.outputs[name])

    def outputs_below(self, group: str) -> list[str]:
        """Return the output names that start with `<group>/`, with that prefix removed."""
        parts = (name.partition("/") for name in self._manifest.outputs)
        return [suffix for prefix, _, suffix in parts if prefix == group]

    def write(self, change: Change) -> StagedWrite:
        """Stage a change without publishing it, so that other changes can be derived from it."""
        if isinstance(change, StagedWrite):
            return change
        df = change.table.conform(change.rows)
        partitioning = self.slicing(change.table)
        if isinstance(change, Replace) and change.buckets:
            partitioning = partitioning.into(change.buckets)
        [partitions] = self._write([change.table], df, partitioning, change.clustered)
        return StagedWrite(change, partitions, self._scan)

    def write_all(self, *changes: Change) -> list[StagedWrite]:
        """Stage several changes concurrently with `write`."""
        return run_concurrently(
            self.spark, *(partial(self.write, change) for change in changes)
        )

    def write_to_each(
        self, tables: Sequence[Table], df: DataFrame, overwrite_ids: Sequence[int] = ()
    ) -> list[StagedWrite]:
        """Stage appends to several tables of the same `family` in a single pass.

        `df` must already be clustered by partition. Each table receives only its own columns.
        """
        dtypes = {
            name: dtype for table in tables for name, dtype in table.columns.items()
        }
        typed_df = df.selectExpr(
            *(f"CAST({name} AS {dtype})" for name, dtype in dtypes.items())
        )
        new_partitions = self._write(
            tables, typed_df, self.slicing(tables[0]), clustered=True
        )
        return [
            StagedWrite(Append(table, df, overwrite_ids), partitions, self._scan)
            for table, partitions in zip(tables, new_partitions)
        ]

    def revise(
        self,
        table: Table,
        affected_df: DataFrame,
        update: Callable[[DataFrame], DataFrame],
    ) -> list[Append]:
        """Return the change, if any, that applies `update` to the partitions of `affected_df`.

        `update` must not move rows between partitions. Publish this change before any new rows.
        """
        partition_ids = self.slicing(table).of(affected_df)
        return (
            [
                Append(
                    table,
                    update(self.read_as_stored(table, partition_ids)),
                    partition_ids,
                )
            ]
            if partition_ids
            else []
        )

    def partition(self, table: Table, partition_ids: Sequence[int]) -> list[Append]:
        """Return the change, if any, that migrates these partitions out of the opening table."""
        snapshot = self._contents(table)
        pending_ids = (
            sorted(set(partition_ids) - set(snapshot.outdated))
            if snapshot.has_opening_rows
            else []
        )
        return (
            [Append(table, self.read_as_stored(table, pending_ids), pending_ids)]
            if pending_ids
            else []
        )

    def publish(
        self,
        *changes: Change,
        outputs: Mapping[str, str] | None = None,
        batch: str | None = None,
        number: int = 0,
    ) -> Mapping[Table, DataFrame]:
        """Commit all `changes` and `outputs` atomically and return the rows written per table.

        `outputs` maps names to folders from `new_output`. A `batch` name makes the call
        idempotent: if the batch is already published, nothing is written or returned. A stream's
        micro-batches share one name and use an increasing sequence `number`.
        """
        if self.has_batch(batch, number) if batch else not (changes or outputs):
            return {}
        snapshots, new_partitions = {}, defaultdict(list)
        for staged in self.write_all(*changes):
            table = staged.change.table
            snapshots[table.name] = staged.applied_to(
                snapshots.get(table.name) or self._contents(table)
            )
            new_partitions[table] += staged.partitions
        root = self.store.path("")
        folders = {
            name: folder.removeprefix(root) for name, folder in (outputs or {}).items()
        }
        self._commit(
            snapshots, folders, self._remembered | ({batch: number} if batch else {})
        )
        return _PublishedRows(dict(new_partitions), self._scan)

    def compact(self, *tables: Table) -> None:
        """Compact partitions fragmented by multiple writes, and partition any opening rows.

        A table that has outgrown its hash buckets is rebucketed.
        """
        changes = []
        for table in tables:
            snapshot = self._contents(table)
            write_counts = Counter(map(slice_of, snapshot.partitions))
            if not table.slicing:
                if write_counts.total() + snapshot.has_opening_rows > 1:
                    changes.append(
                        Replace(table, self.read_as_stored(table).hint("rebalance"))
                    )
            elif (buckets := self._more_buckets(table)) or snapshot.has_opening_rows:
                changes.append(
                    Replace(table, self.read_as_stored(table), buckets=buckets)
                )
            elif fragmented := sorted(
                n for n in write_counts if write_counts[n] > 1 and n is not None
            ):
                changes.append(
                    Append(table, self.read_as_stored(table, fragmented), fragmented)
                )
        self.publish(*changes)

    def _more_buckets(self, table: Table) -> int | None:
        partitioning = self.slicing(table)
        if not isinstance(partitioning, HashPartitioning):
            return None
        required_buckets = partitioning.buckets_for(self.read_as_stored(table).count())
        return required_buckets if required_buckets > partitioning.buckets else None

    def _commit(
        self,
        snapshots: dict[str, TableSnapshot],
        outputs: dict[str, str],
        batches: dict[str, int],
    ) -> None:
        base = self._manifest
        latest = self._newest.refreshed(self.store)
        for name in snapshots:
            if latest.tables.get(name) != base.tables.get(name):
                raise ConcurrentModificationError(name)
        next_manifest = latest.following(snapshots, outputs, batches)
        next_manifest.save(self.store)
        self._manifest, self._newest = (
            base.following(snapshots, outputs, batches),
            next_manifest,
        )

    def _contents(self, table: Table) -> TableSnapshot:
        if table.name in self._manifest.tables:
            return self._manifest.tables[table.name]
        return TableSnapshot(
            [], bool(self._opening and self._opening.holds(f"{table.name}.parquet"))
        )

    def _write(
        self,
        tables: Sequence[Table],
        df: DataFrame,
        partitioning: Partitioning | None,
        clustered: bool,
    ) -> list[list[str]]:
        """Write one table, or several from the same family, and return their new partitions."""
        table = tables[0]
        if partitioning:
            df = df.withColumn(partitioning.column, expr(partitioning.number))
            # Adaptive query execution coalesces small partitions and splits large ones.
            df = df if clustered else df.hint("rebalance", partitioning.column)
        if table.family:
            df = _explode_by_table(df, tables)
        write_dir = f"write_id={self._manifest.version + 1}-{uuid.uuid4().hex}"
        folder = self.store.path(f"{table.folder}/{write_dir}")
        # Keep scan tasks small: a task's shuffle output for one partition cannot be split later.
        with (
            limit_split_size(self.spark),
            limit_codegen_method_size(self.spark),
            overriding(self.spark, _CONCURRENT_WRITER_SETTINGS),
            overriding(
                self.spark, _WRITE_SETTINGS if partitioning and not clustered else {}
            ),
        ):
            writer = df.write.options(**get_row_group_options(self.spark))
            writer.parquet(folder, partitionBy=list(table.partition_columns))
        roots = [
            f"{write_dir}/table={t.name}" if t.family else write_dir for t in tables
        ]
        if not partitioning:
            return [[root] for root in roots]
        return [
            [
                f"{root}/{name}"
                for name in self.store.names(f"{table.folder}/{root}")
                if "=" in name
            ]
            for root in roots
        ]

    def _scan(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        if not partitions:
            return table.conform(self.spark.range(1).select().limit(0))
        # File listings are cached per job. The aliases avoid ambiguous columns in a self-join.
        aliases = (f"{name} AS {name}" for name in table.columns)
        return self._listed(table, tuple(partitions)).selectExpr(*aliases)

    def _list(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        root = self.store.path(table.folder)
        columns = {**table.columns, "write_id": "string", **table.partition_columns}
        reader = self.spark.read.schema(", ".join(map(" ".join, columns.items())))
        return reader.option("basePath", root).parquet(
            *(f"{root}/{path}" for path in partitions)
        )


def trim_keys(df: DataFrame, table: Table) -> DataFrame:
    """Trim the key columns of `table` that may be stored with whitespace padding."""
    trimmed = {
        name: expr(trim_whitespace_sql(name))
        for name in table.columns
        if name in PADDED_KEYS
    }
    return df.withColumns(trimmed) if trimmed else df


def _explode_by_table(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Emit each row once per table, nulling out the columns that belong only to other tables."""
    tables_by_column = {
        name: [t.name for t in tables if name in t.columns] for name in df.columns
    }
    return df.withColumn(
        "table", explode(lit([table.name for table in tables]))
    ).withColumns(
        {
            name: when(col("table").isin(table_names), col(name))
            for name, table_names in tables_by_column.items()
            if 0 < len(table_names) < len(tables)
        }
    )
