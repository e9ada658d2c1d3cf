"""Table maintenance: partitioning and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paytally import tables
from paytally.plans.summaries import get_batch_summaries
from paytally.sources.warehouse import Warehouse

_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Partition the opening tables into the store, and compact partitions fragmented by loads.

    Run this once after the initial migration, so later jobs never scan an opening table, and then
    periodically. It also adds hash buckets to the employee master as it grows. Otherwise,
    partitions produced by a single write are skipped, so a rerun writes nothing. Processes all
    tables, or only those in `names`, and returns the row count of each partition (`slice`).
    """
    if unknown_names := sorted(set(names or ()) - _TABLES.keys()):
        raise ValueError(f"there is no table {', '.join(unknown_names)}")
    warehouse = Warehouse(spark, data_dir, store_dir)
    selected_tables = [_TABLES[name] for name in names or _TABLES]
    warehouse.compact(
        *(table for table in selected_tables if table is not tables.BATCH_SUMMARIES)
    )
    if tables.BATCH_SUMMARIES in selected_tables:
        # Refresh before compacting, since a rewritten summary is treated as up to date.
        warehouse.publish(*get_batch_summaries(warehouse).changes)
        warehouse.compact(tables.BATCH_SUMMARIES)
    partition_id_dfs = (
        warehouse.read_as_stored(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"bigint({warehouse.slicing(table).number if table.slicing else 'NULL'}) AS slice",
        )
        for table in selected_tables
    )
    by_partition = reduce(DataFrame.union, partition_id_dfs).groupBy(
        "table_name", "slice"
    )
    return by_partition.agg(expr("count(*) AS stored_rows"))
