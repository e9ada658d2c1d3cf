"""Partitioning schemes for large tables, whose partitions are read and replaced individually.

Each partition has an integer ID, also called a slice. The number of partitions is bounded by the
registry, the calendar or a constant, so lists of IDs stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

# Part of the storage layout: a table has this many hash buckets unless its manifest overrides it.
INITIAL_BUCKETS = 16
MAX_BUCKETS = 16_384
ROWS_PER_BUCKET = 250_000


class Partitioning:
    def __init__(self, column: str, number: str):
        """`column` is the partition column, and `number` the SQL expression for its value."""
        self.column, self.number = column, number

    def of(self, df: DataFrame) -> list[int]:
        """Return the sorted partition IDs of `df`, which needs only the columns `number` uses."""
        id_rows = df.selectExpr(self.number).distinct().collect()
        return sorted(
            partition_id for (partition_id,) in id_rows if partition_id is not None
        )

    def holds(self, partition_ids: Sequence[int]) -> str:
        """Return a SQL predicate matching the rows in `partition_ids`, which must be sorted."""
        if isinstance(partition_ids, range):
            return f"{self.number} BETWEEN {partition_ids[0]} AND {partition_ids[-1]}"
        return f"{self.number} IN ({', '.join(f'{number:d}L' for number in partition_ids)})"

    def bounds(self, partition_ids: Sequence[int]) -> str:
        """Return a looser predicate on stored columns, for pushdown to unpartitioned Parquet."""
        return "true"


class HashPartitioning(Partitioning):
    """Partition by the hash of an integer `key`, so looking up a few keys reads few buckets."""

    def __init__(self, key: str, buckets: int = INITIAL_BUCKETS):
        self._key, self.buckets = key, buckets
        super().__init__("bucket", f"pmod(hash(bigint({key})), {buckets})")

    def into(self, buckets: int) -> HashPartitioning:
        return HashPartitioning(self._key, buckets)

    def buckets_for(self, row_count: int) -> int:
        """Return the number of buckets needed for `row_count` rows.

        The count only doubles, so all rewrites of a growing table together cost twice the last one.
        """
        buckets = self.buckets
        while row_count > buckets * ROWS_PER_BUCKET and buckets < MAX_BUCKETS:
            buckets *= 2
        return buckets


class PeriodPartitioning(Partitioning):
    def __init__(self):
        super().__init__(
            "period", "anio * 100L + nvl(pmod(try_cast(quincena AS int), 100), 0)"
        )

    @staticmethod
    def of_year(year: int) -> range:
        return range(year * 100, (year + 1) * 100)

    def bounds(self, partition_ids: Sequence[int]) -> str:
        return f"anio BETWEEN {partition_ids[0] // 100} AND {partition_ids[-1] // 100}"


class MonthPartitioning(Partitioning):
    """Partition by the month of `day` as yyyymm, or 0 if it is null.

    The optional SQL predicate `apart` appends a digit: 1 for matching rows and 0 for the rest.
    """

    def __init__(self, day: str, apart: str | None = None):
        self._day, self._scale = day, 10 if apart else 1
        month = f"nvl({_year_month_sql(day)}, 0)"
        super().__init__(
            "slice", f"{month} * 10 + IF({apart}, 1, 0)" if apart else month
        )

    def between(self, first: date, last: date) -> range:
        """Return the partition IDs covering the dates from `first` to `last`, inclusive."""
        return self._range(*(day.year * 100 + day.month for day in (first, last)))

    def spanned(self, df: DataFrame, first: str, last: str) -> range:
        """Return the partition IDs from the earliest `first` to the latest `last` date, if any."""
        months = df.selectExpr(
            f"min({_year_month_sql(first)})", f"max({_year_month_sql(last)})"
        ).first()
        return range(0) if None in tuple(months) else self._range(*months)

    def _range(self, first_month: int, last_month: int) -> range:
        return range(first_month * self._scale, (last_month + 1) * self._scale)

    def bounds(self, partition_ids: Sequence[int]) -> str:
        months = [partition_ids[0] // self._scale, partition_ids[-1] // self._scale]
        first, last = (f"make_date({n // 100}, {n % 100}, 1)" for n in months)
        return (
            f"{self._day} BETWEEN {first} AND last_day({last})"
            if months[0] > 0
            else "true"
        )


class SheetPartitioning(Partitioning):
    """Partition staged rows by consuming load: payroll sheets by run, `sheet_names` by name.

    Every load reads partition 0. It holds the rows that cannot be assigned to a single load, and
    the first row of each payroll sheet, since a header applies to its file regardless of its run.
    """

    def __init__(self, *sheet_names: str):
        self._named = sheet_names
        names_sql = ", ".join(map(repr, sheet_names))
        super().__init__(
            "slice",
            f"""CASE WHEN hoja NOT IN ({names_sql}) THEN IF(fila > 1, nvl(ctrl_idx, 0), 0)
                WHEN ctrl_idx IS NULL THEN -array_position(array({names_sql}), hoja) ELSE 0 END""",
        )

    def needed(
        self, sheet_names: Iterable[str] = (), runs: Iterable[int] = ()
    ) -> list[int]:
        """Return the partition IDs needed to read all rows for `sheet_names` and `runs`."""
        return sorted(
            {0, *runs, *(-1 - self._named.index(sheet) for sheet in sheet_names)}
        )


def _year_month_sql(day: str) -> str:
    return f"year({day}) * 100 + month({day})"
