"""Migrate tables from an existing database into the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paytally import tables
from paytally.scratch import write_and_read
from paytally.sources.database import scan_table

# The source database stores positions in a separate table. The warehouse denormalizes them into
# the employee master.
POSITIONS = tables.Table(
    "empleados_nomina", {"id_empleado": "bigint", **tables.POSITION_FIELDS}
)

COPIED_TABLES = (
    tables.CALENDAR,
    tables.CLASSES,
    tables.CONCEPTS,
    tables.RUNS,
    tables.EMPLOYEES,
    tables.CHANGE_LOG,
    tables.TOTALS,
    tables.EARNINGS,
    tables.DEDUCTIONS,
    tables.FEES,
    tables.TRANSFERS,
    tables.TRANSFER_BATCHES,
    tables.CHEQUES,
    tables.MOVEMENTS,
)


def copy_database(spark: SparkSession, url: str, data_dir: str) -> DataFrame:
    """Copy the database's tables into a new `data_dir` as its initial load; return row counts."""

    def copy_table(table: tables.Table) -> DataFrame:
        source_df = scan_table(spark, url, table)
        if table is tables.EMPLOYEES:
            positions = scan_table(spark, url, POSITIONS)
            source_df = source_df.drop(*tables.POSITION_FIELDS).join(
                positions, "id_empleado", "left"
            )
        copied_df = write_and_read(
            table.conform(source_df), f"{data_dir}/{table.name}.parquet"
        )
        return copied_df.selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS rows_copied"
        )

    return reduce(DataFrame.unionByName, map(copy_table, COPIED_TABLES))
