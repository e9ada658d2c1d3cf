"""Order-dependent operators for groups that may be too large for one task.

A window over a whole file, payee or table runs in a single task. These operators split each
group into blocks of consecutive rows, process the blocks in parallel, and pass only one or two
rows per block to the group-wide step. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from paytally.operators.joins import lookup
from paytally.scratch import materialize

ROWS_PER_BLOCK = 10_000

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def dense_block(position_col: str) -> Column:
    """Return the block id for a gapless sequence column, such as the row number in a file."""
    return expr(f"{position_col} DIV {ROWS_PER_BLOCK}")


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a `block` id by range partitioning, which balances blocks even if `order` is sparse."""
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as column `name`, in the given order and starting at `first`.

    Rows are sorted into range partitions and materialized, which keeps the numbers stable
    downstream. Only the partition sizes are collected to the driver.
    """
    sorted_rows = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_sql = f"CAST(shiftright({name}, {_ROW_BITS}) AS int)"
    partition_sizes = dict(sorted_rows.groupBy(expr(partition_sql)).count().collect())
    offsets, start = [], first
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{start - (partition_id << _ROW_BITS)}L")
        start += partition_sizes.get(partition_id, 0)
    return sorted_rows.withColumn(
        name, expr(f"{name} + array({', '.join(offsets)})[{partition_sql}]")
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per group as column `name`, like `row_number` over a window."""
    numbered = number_rows(df, [*keys, *order], name)
    group_starts = numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
    rank = expr(f"{name} - _start + 1")
    return lookup(numbered, group_starts, keys).withColumn(name, rank).drop("_start")


def is_first_in_partition() -> Column:
    """Return a boolean column that is true for the first row of each partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS) == 0


def next_free_number(df: DataFrame, column: str) -> int:
    """Return the maximum of `column` plus one, or 1 if it has no values."""
    max_value = df.agg(F.max(column)).first()[0]
    return 1 if max_value is None else max_value + 1


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, value: Column | str
) -> DataFrame:
    """Add `previous` and `next`, the lag and lead of `value` within each group."""
    block_window = Window.partitionBy(*keys, block).orderBy(order)
    per_block = df.withColumns(
        {
            "previous": lag(value).over(block_window),
            "next": lead(value).over(block_window),
            "_opens": lag(lit(False), 1, True).over(block_window),
            "_closes": lead(lit(False), 1, True).over(block_window),
        }
    )
    # Among boundary rows, a block's first row directly follows the previous block's last row.
    group_window = Window.partitionBy(*keys).orderBy(order)
    boundary_rows = per_block.filter("_opens OR _closes").withColumns(
        {
            "previous": when(per_block._opens, lag(value).over(group_window)).otherwise(
                per_block.previous
            ),
            "next": when(per_block._closes, lead(value).over(group_window)).otherwise(
                per_block.next
            ),
        }
    )
    return (
        per_block.filter("NOT (_opens OR _closes)")
        .unionByName(boundary_rows)
        .drop("_opens", "_closes")
    )


def with_earlier_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column | str,
) -> DataFrame:
    """Add `earlier_max`, the running maximum of `value` per group, excluding the current row."""
    df = df.withColumn("_block", block)
    frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    preceding_blocks_max = (
        df.groupBy(*keys, "_block")
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(group_window))
    )
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(*frame)
    )
    return (
        df.join(preceding_blocks_max, [*keys, "_block"])
        .withColumn(
            "earlier_max", greatest(F.max(value).over(block_window), "_carried")
        )
        .drop("_block", "_carried")
    )


def sort_nulls_last(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls last, as expected in reports. Spark's default is nulls first."""
    return df.orderBy(*map(asc_nulls_last, keys))
